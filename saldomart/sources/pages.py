"""Parse landed responses from the ERP's paginated JSON services.

A page has the form ``{"value": [records], "@odata.nextLink": "..."}``. Pages may be duplicated,
truncated or replaced by an error message, and field name spelling varies between pages. Each
record is therefore parsed as a string map and matched to columns by name.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from saldomart.functions.names import normalized_name
from saldomart.sources.conform import conform_records
from saldomart.sources.datasets import Dataset

PAGE_SCHEMA = "page_id bigint, run_date date, service string, request_id bigint, page_no int, body string"
_PAGE_METADATA_COLUMNS = ["page_id", "run_date", "service", "request_id", "page_no"]

_ENVELOPE_SCHEMA = (
    "page struct<value: string, `@odata.nextLink`: string>, closed boolean, flaw string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# Starting at the end of the previous match, captures any strings and punctuation, then the next
# unquoted number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
# Matches the opening quote of a string that starts like a JSON object or array.
_JSON_LIKE_STRING_PATTERN = r'"(?<!\\")(?=[{\[]|\\u00[57][bB])'
# Number of page ID buckets, which bounds the size of the broadcast used for deduplication.
_HASH_BUCKETS = 2**22


def read_page_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read one page per file, using the last number in the file name as ``page_id``.

    The other metadata columns of ``PAGE_SCHEMA`` come from partition folders such as
    ``run_date=2026-07-05/service=gl_entries/request_id=1/page_no=1`` and are null if the folder is
    missing. Filtering on these columns prunes entire files.
    """
    page_id = F.regexp_extract("_metadata.file_name", r"(\d+)\D*$", 1).try_cast(
        "bigint"
    )
    error_message = F.format_string(
        "The name of %s lacks a page number.", "_metadata.file_path"
    )

    def extract_partition_column(name: str, dtype: str) -> Column:
        value = F.regexp_substr("_metadata.file_path", F.lit(f"(?<=/{name}=)[^/]+"))
        return value.cast(dtype).alias(name)

    return reader.text(folder, wholetext=True, recursiveFileLookup=True).select(
        F.coalesce(page_id, F.raise_error(error_message)).alias("page_id"),
        extract_partition_column("run_date", "date"),
        extract_partition_column("service", "string"),
        extract_partition_column("request_id", "bigint"),
        extract_partition_column("page_no", "int"),
        F.col("value").alias("body"),
    )


def deduplicate_pages(pages_df: DataFrame) -> DataFrame:
    """Remove duplicate pages.

    Duplicates are detected from IDs alone. Only pages that share a bucket with one are shuffled.
    """
    bucket = F.pmod("page_id", F.lit(_HASH_BUCKETS))
    duplicate_buckets_df = (
        pages_df.groupBy("page_id")
        .count()
        .filter("count > 1")
        .select(bucket.alias("_slot"))
    )
    buckets_df = F.broadcast(duplicate_buckets_df.distinct())
    join_condition = bucket == F.col("_slot")
    deduplicated_df = pages_df.join(
        buckets_df, join_condition, "left_semi"
    ).dropDuplicates(_PAGE_METADATA_COLUMNS)
    return pages_df.join(buckets_df, join_condition, "left_anti").unionByName(
        deduplicated_df
    )


def inspect_pages(pages_df: DataFrame) -> DataFrame:
    """Add the ``readable``, ``continues`` (has a next link) and ``record_count`` columns."""
    return _parse_page_body(pages_df, F.col("body")).selectExpr(
        *pages_df.columns,
        "page is not null as readable",
        "coalesce(page.`@odata.nextLink` != '', false) as continues",
        "zeroifnull(array_size(filter(items, item -> startswith(item, '{')))) as record_count",
    )


def find_unreadable_pages(pages_df: DataFrame) -> DataFrame:
    """Return the deduplicated pages whose body is not a single JSON object."""
    unreadable_df = inspect_pages(pages_df).filter("not readable")
    return unreadable_df.select(*pages_df.columns).dropDuplicates(
        _PAGE_METADATA_COLUMNS
    )


def explode_page_records(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with a ``record`` map and a 1-based ``record_no``.

    Records are numbered within each page. Unreadable pages produce no rows.
    """
    # Spark parses unquoted numbers as doubles, so quote them to preserve every digit.
    body = F.regexp_replace("body", _NEXT_NUMBER_PATTERN, '$1"$2"')
    # An inner explode would make Spark infer a filter that parses every page again.
    items_df = _parse_page_body(pages_df, body).selectExpr(
        "*", "posexplode_outer(items) as (place, item)"
    )
    return items_df.filter("startswith(item, '{')").selectExpr(
        *_PAGE_METADATA_COLUMNS,
        "place + 1 as record_no",
        "from_json(item, 'map<string, string>') as record",
    )


def conform_page_records(records_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Conform ``explode_page_records`` output to the staging schema, with lineage columns first."""
    lineage_columns = ["page_id", "record_no", "run_date"]
    field_names = F.transform(F.map_keys("record"), normalized_name)
    fields_df = records_df.select(
        *lineage_columns,
        field_names.alias("names"),
        F.map_values("record").alias("values"),
    )
    return conform_records(fields_df, dataset, lineage_columns)


def extract_service_records(pages_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return cleaned records from the deduplicated pages of a dataset's service."""
    service_pages_df = pages_df.filter(F.col("service") == dataset.source)
    return conform_page_records(
        explode_page_records(deduplicate_pages(service_pages_df)), dataset
    )


def _parse_page_body(pages_df: DataFrame, body: Column) -> DataFrame:
    """Add the parsed ``page`` (null unless the body is a single JSON object) and its ``items``.

    Spark's parser ignores anything after the first JSON value, so trailing content needs two
    checks. Wrapping the body in an envelope that ends with a sentinel field rejects everything
    except trailing fields, and wrapping it in an array rejects those.

    The page's fields are parsed as strings so that only malformed JSON counts as a corrupt record.
    However, a string containing JSON is then indistinguishable from an object. Pages with such
    strings are parsed again with a space prepended to each of them, and items that no longer look
    like objects are set to null.
    """

    def parse_envelope(text: Column) -> Column:
        envelope = F.concat(F.lit('{"page":'), text, F.lit(',"closed":true}'))
        return F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)

    def parse_items(page: Column) -> Column:
        return F.from_json(
            F.when(page["value"].startswith("["), page["value"]), "array<string>"
        )

    is_valid_sql = (
        "it.flaw is null and it.closed and json_array_length('[' || body || ']') = 1"
    )
    # A single-element array references the parse expression once, so filtering does not reparse.
    parsed_df = pages_df.withColumn("parsed", F.array(parse_envelope(body))).selectExpr(
        "*", f"get(filter(parsed, it -> {is_valid_sql}), 0).page as page"
    )
    items = parse_items(F.col("page"))
    padded_items = parse_items(
        parse_envelope(F.regexp_replace("body", _JSON_LIKE_STRING_PATTERN, '" '))[
            "page"
        ]
    )
    object_items = F.zip_with(
        items, padded_items, lambda item, padded: F.when(padded.startswith("{"), item)
    )
    return parsed_df.withColumn(
        "items",
        F.when(F.col("body").rlike(_JSON_LIKE_STRING_PATTERN), object_items).otherwise(
            items
        ),
    )
