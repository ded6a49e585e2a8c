"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names of the operators' output and intermediate columns.
CLASHING_COLUMNS = """
    anchor block bucket bytes component_id content copies copy_no decoded digest document draw hash
    hits keep_id kept members n_tokens n_words record row salt score spans tag words _place _text
""".split()
_FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on with as be by".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
}


def generate_text(seed, num_words: int, lang: str = "en") -> str:
    """Generate sentences of random words mixed with a language's function words."""
    rng = random.Random(f"{seed} {lang}")

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choices(
                _FUNCTION_WORDS[lang], [1 / rank for rank in range(1, 17)]
            )[0]
        word = "".join(rng.choices("aeioubdfglmnprstéü", k=rng.randint(3, 8)))
        return word + rng.choices(["", ",", ".", ".\n"], [40, 3, 4, 1])[0]

    return " ".join(generate_word() for _ in range(num_words))


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Build rows with null/empty/blank/long text, null/negative/repeated IDs and duplicates."""
    duplicate_text = generate_text("repeated", 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "één"),
        (5, generate_text("long", long_text_words)),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, generate_text("one", 80)),
        (7, generate_text("other", 80)),
        (None, generate_text("nameless", 70)),
        (None, None),
        (-8, "İK\N{KELVIN SIGN} \xa0 \N{EM SPACE} 😀😀 漢字\x00 \x1c<|endoftext|>"),
        (2**62, "x" * 3000),
    ]


def make_documents_df(spark, rows):
    """Build a DataFrame of ``(doc_id, text[, lang[, source]])`` rows; omitted columns are null."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_clashing_columns(table):
    """Add columns whose names collide with operator columns or require quoting."""
    return table.withColumns({name: F.lit(name) for name in [*CLASHING_COLUMNS, "a.b"]})


def read_stored_rows(
    folder: str, *columns: str, table: str = "documents"
) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def get_physical_plan(table) -> str:
    """Return the physical plan as text; after an action on ``table``, this is the final plan."""
    return table._jdf.queryExecution().executedPlan().toString()
