"""Duplicate detection for integer keys, without shuffling the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldomart.storage.scratch import materialize

# Keys map onto this many 64-bit words, which caps the broadcast bitmap at about a million rows.
BITMAP_WORDS = 1 << 20


def build_duplicate_bitmap(df: DataFrame, key: str) -> DataFrame:
    """Build a materialized bitmap that flags every duplicate key; false positives are possible.

    With tens of millions of duplicate keys the bitmap saturates and flags nearly every key.
    """
    blocks = df.dropna(subset=[key]).groupBy(F.shiftright(key, 6).alias("block"))
    block_stats = blocks.agg(
        F.count("*").alias("count"),
        F.bit_or(_bit_mask(key)).alias("seen"),
        F.bit_xor(_bit_mask(key)).alias("odd"),
    )
    # Keys that occur twice cancel out in the XOR. If they do not account for all extra rows,
    # any key seen in the block may be a duplicate.
    even_bits_sql = "seen ^ odd"
    candidate_bits = F.expr(
        f"if(count = bit_count(seen) + bit_count({even_bits_sql}), {even_bits_sql}, seen)"
    )
    word_index = F.pmod("block", F.lit(BITMAP_WORDS)).alias("_word")
    duplicate_blocks = block_stats.filter("count > bit_count(seen)")
    return materialize(
        duplicate_blocks.groupBy(word_index).agg(
            F.bit_or(candidate_bits).alias("_bits")
        )
    )


def split_duplicate_candidates(
    df: DataFrame, key: str, bitmap: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with null or known-unique keys, and duplicate candidates.

    Candidates are the rows flagged by ``build_duplicate_bitmap``.
    """
    word_index = F.pmod(F.shiftright(key, 6), F.lit(BITMAP_WORDS))
    is_candidate = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(_bit_mask(key)) != 0
    )
    bitmap = F.broadcast(bitmap)
    return df.join(bitmap, is_candidate, "left_anti"), df.join(
        bitmap, is_candidate, "left_semi"
    )


def _bit_mask(key: str) -> Column:
    return F.expr(f"shiftleft(1L, int(`{key}` & 63))")
