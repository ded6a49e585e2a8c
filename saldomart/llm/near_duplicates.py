"""Near-duplicate detection using MinHash LSH and exact verification.

1. Compute a MinHash sketch for each text and split it into bands. Exact duplicates are collapsed.
2. Texts that share a band share a bucket. The many overlapping buckets of a near-duplicate cluster
   are merged into a neighbourhood, so a text is shuffled a few times rather than once per band.
3. A task finds the connected components of a neighbourhood using the full shingle sets. It emits
   one edge per text rather than all pairs.
4. A neighbourhood too large for one task is verified in overlapping blocks, which connects nearly
   all of a true cluster. The remaining unmatched texts are compared with every block if they share
   enough shingles with the others, so no candidate is lost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldomart.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    text_slices,
    as_contiguous_array,
)
from saldomart.llm.columns import doc_id, sanitize_text
from saldomart.llm.components import connected_components
from saldomart.llm.groups import (
    join_salted,
    add_salt,
    with_group_aggregates,
    with_bloom_filter_flag,
)
from saldomart.llm.similarity_sketch import (
    ShingleSets,
    band_keys,
    shingle_sets,
    compute_sketches,
)
from saldomart.operators.joins import lookup
from saldomart.operators.rows import first_per_key
from saldomart.storage.scratch import materialize

# Fixed overhead added to each text's size, so that a block of tiny texts has a bounded row count.
_TEXT_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class Settings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    ``miss_chance`` is the approximate false negative rate for pairs exactly at ``similarity``,
    given enough bands; it is far lower for more similar pairs. A task verifies about twice
    ``block_bytes`` of text at a time.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 64
    band_width: int = 5
    miss_chance: float = 1e-6
    block_bytes: int = 1 << 20
    seed: int = 0

    def is_similar(self, intersection, union):
        """Check set sizes (arrays or columns) against ``similarity`` rounded to six decimals."""
        return 10**6 * intersection >= round(10**6 * self.similarity) * union

    @property
    def shared_bands(self) -> int:
        """The number of matching bands to require given ``miss_chance``; at least one."""
        match_prob = self.similarity**self.band_width
        cdf = 0.0
        for matches in range(self.bands):
            mismatches = self.bands - matches
            cdf += (
                math.comb(self.bands, matches)
                * match_prob**matches
                * (1 - match_prob) ** mismatches
            )
            if cdf > self.miss_chance:
                return max(matches, 1)
        return self.bands


def near_duplicates(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    A text without words is never linked. Rows that share an id are treated as one document, with
    the links of all its texts. A row with a null id is never linked, has no component and is kept.
    """
    texts = documents.select(doc_id(), sanitize_text())
    sketches = materialize(_compute_sketches(texts, settings))
    clustered = lookup(sketches, _find_components(texts, sketches, settings), "doc_id")
    return clustered.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) as component_id",
        "component is null as kept",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Keep one row per ``near_duplicates`` cluster, with all its columns.

    If several rows share the kept id, one is chosen deterministically. All null-id rows are kept.
    """
    texts = documents.select(doc_id(), sanitize_text())
    sketches = materialize(_compute_sketches(texts, settings))
    dropped_ids = _find_components(texts, sketches, settings).select("doc_id")
    non_unique_ids = (
        sketches.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )

    rows = documents.select(doc_id(), F.struct("*").alias("document"))
    rows = with_bloom_filter_flag(rows, dropped_ids.union(non_unique_ids), "doc_id")
    is_candidate = F.col("maybe") & F.isnotnull("doc_id")
    retained = rows.filter(is_candidate).join(dropped_ids, "doc_id", "left_anti")
    deduplicated = first_per_key(
        retained, ["doc_id"], [F.xxhash64(F.col("document").cast("string"))]
    )
    return rows.filter(~is_candidate).unionByName(deduplicated).select("document.*")


def _compute_sketches(texts: DataFrame, settings: Settings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in text_slices(batch["text"])):
                sets = shingle_sets(chunk["text"], settings.shingle_words)
                sketches = compute_sketches(
                    sets, settings.bands * settings.band_width, settings.seed
                )
                keys = band_keys(sketches, settings.bands).ravel()
                buckets = to_list_array(
                    keys, np.arange(0, len(keys) + 1, settings.bands)
                )
                columns = {name: chunk[name] for name in ("doc_id", "digest", "bytes")}
                yield pa.record_batch(
                    columns | {"n_shingles": sets.sizes, "buckets": buckets}
                )

    extra_columns = {
        "digest": F.unhex(F.sha2("text", 256)),
        "bytes": _estimated_row_bytes(),
    }
    schema = (
        "doc_id long, digest binary, bytes int, n_shingles long, buckets array<long>"
    )
    return texts.withColumns(extra_columns).mapInArrow(sketch_batches, schema)


def _estimated_row_bytes() -> Column:
    return F.octet_length("text") + _TEXT_OVERHEAD_BYTES


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct texts of ``members``, plus any Bloom filter false positives."""
    return (
        with_bloom_filter_flag(texts, members, "doc_id")
        .filter("maybe")
        .drop("maybe")
        .distinct()
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``doc_id, component`` for each document connected to one with a smaller id."""
    valid_sketches = sketches.filter("doc_id is not null and n_shingles > 0")
    exact_duplicates = with_group_aggregates(
        valid_sketches,
        "digest",
        "doc_id",
        "copies > 1",
        copies=F.count("*"),
        other=F.min("doc_id"),
    )
    distinct_sketches = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("buckets").alias("buckets")
    )
    text_sizes = valid_sketches.select("doc_id", "digest", "bytes").distinct()
    doc_sizes = text_sizes.groupBy("doc_id").agg(F.sum("bytes").alias("bytes"))
    candidates = materialize(
        _find_candidates(distinct_sketches, settings).join(doc_sizes, "doc_id")
    )
    members = materialize(_assign_neighbourhoods(candidates, settings))

    edges = _verify_candidates(_build_overlapping_tiles(members), texts, settings)
    components = connected_components(
        edges.union(exact_duplicates.select("doc_id", "other"))
    )
    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        tiles = materialize(
            _build_unmatched_tiles(
                _prune_candidates(multi_block_members, texts, settings),
                components,
                settings,
            )
        )
        components = connected_components(
            components.union(_verify_candidates(tiles, texts, settings))
        )
    return components.toDF("doc_id", "component")


def _find_candidates(sketches: DataFrame, settings: Settings) -> DataFrame:
    """Return documents that share enough buckets, with each bucket's smallest id in ``leaders``.

    Two documents that share k buckets still collide after each drops its k - 1 largest buckets.
    This eliminates hot buckets caused only by a common passage.
    """
    collisions = with_group_aggregates(
        sketches.select("doc_id", F.explode("buckets").alias("bucket")),
        "bucket",
        "doc_id",
        "crowd > 1",
        crowd=F.count("*"),
        leader=F.min("doc_id"),
    )
    buckets_by_size = F.sort_array(
        F.collect_list(F.struct("crowd", "bucket", "leader"))
    )
    doc_buckets = collisions.groupBy("doc_id").agg(
        buckets_by_size["leader"].alias("leaders")
    )
    prefix_length = F.size("leaders") - (settings.shared_bands - 1)
    return doc_buckets.filter(prefix_length > 0).withColumn(
        "leaders", F.slice("leaders", 1, prefix_length)
    )


def _assign_neighbourhoods(candidates: DataFrame, settings: Settings) -> DataFrame:
    """Merge whole buckets into neighbourhoods and return ``neighbourhood, doc_id, bytes, blocks``.

    A document's ``home`` is its most frequent bucket leader. Each bucket is assigned to the
    ``home`` of its member with the smallest id.
    """

    def leader_sort_key(leader: Column) -> Column:
        num_other_buckets = F.size(F.array_remove("leaders", leader))
        return F.struct(num_other_buckets.alias("elsewhere"), leader.alias("leader"))

    leaders = F.array_distinct("leaders")
    with_top_leader = candidates.withColumn(
        "home", F.array_min(F.transform(leaders, leader_sort_key))["leader"]
    )
    assignments = with_group_aggregates(
        with_top_leader.select(
            "doc_id", "bytes", "home", F.explode(leaders).alias("leader")
        ),
        "leader",
        "doc_id",
        "crowd > 1",
        crowd=F.count("*"),
        neighbourhood=F.min_by("home", "doc_id"),
    )
    members = materialize(
        assignments.select("neighbourhood", "doc_id", "bytes").distinct()
    )
    num_blocks = F.ceil(F.sum("bytes") / settings.block_bytes)
    return with_group_aggregates(members, "neighbourhood", "doc_id", blocks=num_blocks)


def _build_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood, hash-partitioning large ones twice so blocks overlap."""
    passes = F.sequence(F.lit(1), F.least("blocks", F.lit(2)))
    block_id = F.pmod(F.xxhash64("neighbourhood", "deal", "doc_id"), "blocks")
    return members.withColumn("deal", F.explode(passes)).select(
        F.xxhash64("neighbourhood", "deal", block_id).alias("tile"),
        "doc_id",
        F.col("doc_id").alias("component"),
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Drop members with too many unshared shingles to meet the similarity threshold.

    These texts became candidates only because of a long common passage. A hash collision can
    make a shingle look shared, but never the reverse.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in text_slices(batch["text"])):
                sets = shingle_sets(chunk["text"], settings.shingle_words)
                doc_metadata = chunk.drop_columns("text").append_column(
                    "size", pa.array(sets.sizes)
                )
                shingles = pa.array(sets.hashes[sets.ids].view(np.int64))
                yield doc_metadata.take(sets.rows).append_column("shingle", shingles)

    doc_columns = ["doc_id", "bytes", "size"]
    unshared_shingles = (
        _get_member_texts(members, texts)
        .withColumn("bytes", _estimated_row_bytes())
        .mapInArrow(explode_shingles, "doc_id long, bytes int, size long, shingle long")
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            *(F.min(column).alias(column) for column in doc_columns)
        )
        .filter("texts = 1")
    )
    num_shared = F.col("size") - F.col("count")
    below_threshold = (
        unshared_shingles.groupBy(*doc_columns)
        .count()
        .filter(~settings.is_similar(num_shared, F.col("size")))
    )
    # An id with several texts has more bytes than any one of them, so the anti join retains it.
    return members.join(below_threshold, ["doc_id", "bytes"], "left_anti")


def _build_unmatched_tiles(
    members: DataFrame, components: DataFrame, settings: Settings
) -> DataFrame:
    """Build tiles pairing members outside their neighbourhood's main component with all others."""
    clustered = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    clustered = clustered.withColumn("component", F.coalesce("component", "doc_id"))
    clustered = materialize(add_salt(clustered, "doc_id").drop("blocks"))
    component_sizes = clustered.groupBy("neighbourhood", "component").agg(
        F.sum("bytes").alias("bytes"),
        F.expr("bit_or(shiftleft(1L, salt))").alias("salts"),
    )
    layouts = component_sizes.groupBy("neighbourhood").agg(
        F.max(F.struct("bytes", "component"))["component"].alias("main"),
        F.ceil(F.max("bytes") / settings.block_bytes).alias("main_blocks"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / settings.block_bytes).alias(
            "stray_blocks"
        ),
        F.bit_or("salts").alias("salts"),
    )
    # Blocks of unmatched members are numbered before those of the main (largest) component.
    block_pairs = join_salted(
        clustered, layouts.filter("stray_blocks > 0"), "neighbourhood"
    ).selectExpr(
        "*",
        """if(component = main, stray_blocks + pmod(xxhash64(doc_id), main_blocks),
              pmod(xxhash64(doc_id), stray_blocks)) as block""",
        "explode(sequence(0L, stray_blocks - 1 + if(component = main, 0, main_blocks))) as partner",
    )
    tile_expr = "xxhash64(neighbourhood, least(block, partner), greatest(block, partner)) as tile"
    return block_pairs.selectExpr(tile_expr, "doc_id", "component")


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``one, other`` edges spanning the components that similar pairs connect per tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sets = shingle_sets(as_contiguous_array(tile["text"]), settings.shingle_words)
        edges = list(_spanning_edges(sets, tile["component"].to_numpy(), settings))
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})

    # Near-duplicates compress so well that size-based coalescing would put many tiles in one task.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_texts = (
        _get_member_texts(tiles, texts)
        .join(tiles, "doc_id")
        .repartition(num_partitions, "tile")
    )
    return materialize(
        tile_texts.groupBy("tile").applyInArrow(find_tile_edges, "one long, other long")
    )


def _spanning_edges(
    sets: ShingleSets, components: np.ndarray, settings: Settings
) -> Iterator[tuple[int, int]]:
    """Yield an edge from each component to the smallest component id reachable via similar texts.

    The traversal starts from one component at a time and never compares already connected texts.
    """
    num_texts = len(components)
    offsets = lengths_to_offsets(sets.sizes)
    is_shared = np.bincount(sets.ids)[sets.ids] > 1
    rows = sets.rows[is_shared]
    ids = sets.ids[is_shared]
    # A text with too many unshared shingles cannot match any other text in this tile.
    shared_counts = np.bincount(rows, minlength=num_texts)
    unvisited = (sets.sizes > 0) & settings.is_similar(shared_counts, sets.sizes)
    in_query = np.zeros(len(sets.hashes), bool)
    for root in np.unique(components[unvisited]):
        frontier = np.flatnonzero(unvisited & (components == root)).tolist()
        unvisited[frontier] = False
        while frontier and unvisited.any():
            query_row = frontier.pop()
            query_ids = sets.ids[offsets[query_row] : offsets[query_row + 1]]
            max_overlap = np.minimum(shared_counts, shared_counts[query_row])
            if not np.any(
                unvisited
                & settings.is_similar(
                    max_overlap, sets.sizes + len(query_ids) - max_overlap
                )
            ):
                continue
            in_query[query_ids] = True
            overlap = np.bincount(rows[in_query[ids]], minlength=num_texts)
            in_query[query_ids] = False
            is_match = unvisited & settings.is_similar(
                overlap, sets.sizes + len(query_ids) - overlap
            )
            if is_match.any():
                matched_components = np.unique(components[is_match])
                yield from ((component, root) for component in matched_components)
                reached_rows = np.flatnonzero(
                    unvisited & np.isin(components, matched_components)
                )
                frontier.extend(reached_rows)
                unvisited[reached_rows] = False
                rows, ids = rows[unvisited[rows]], ids[unvisited[rows]]
