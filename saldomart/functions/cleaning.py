"""Parse raw strings into typed values. Unparseable input becomes null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldomart.functions.money import AMOUNT_TYPE

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\N{NEXT LINE}\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(ord("\N{EN QUAD}"), ord("\N{HAIR SPACE}") + 1)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Strings parsed as true in a boolean flag.
TRUE_VALUES = ("true", "1", "yes", "ja", "y")

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?"
# Values that are zero or underflow to zero, with an exponent out of range for a decimal cast.
_UNDERFLOW_NUMBER = rf"{_MANTISSA}[eE]-\d{{5,}}|[+-]?(?:0++\.?0*+|\.0++)[eE]\+?\d++"

# Years 1678 to 2261. Dates outside this range are placeholders or typos.
_YEAR = r"167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01]"
_COMMON_DATE_PATTERN = r"20\d\d-\d\d-\d\d"
# Supported date formats, with capture groups for year, month and day. The first match is used.
_DATE_PATTERNS = (
    rf"(?<y1>{_YEAR})-(?<m1>\d\d)(?:-(?<d1>\d\d)(?:[T ].*+)?)?",
    rf"(?<y2>{_YEAR})(?<m2>\d\d)(?<d2>\d\d)",
    rf"(?<m3>0?\d|1[0-2])[./](?<d3>\d\d?)[./](?<y3>{_YEAR})",
    rf"(?<d4>\d\d)[./](?<m4>\d\d?)[./](?<y4>{_YEAR})",
)
# Capture groups of unmatched formats expand to empty strings.
_ISO_DATE_REPLACEMENT = "${y1}${y2}${y3}${y4}-${m1}${m2}${m3}${m4}-${d1}${d2}${d3}${d4}"


def strip(raw: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(raw, F.lit(WHITE_SPACE))


def clean_text(raw: Column) -> Column:
    """Strip whitespace and convert empty strings to null."""
    return F.nullif(strip(raw), F.lit(""))


def clean_amount(raw: Column) -> Column:
    """Parse a plain or scientific ASCII number to two decimals, rounding half away from zero."""
    return _parse_decimal(raw, AMOUNT_TYPE)


def clean_integer(raw: Column, integer_type: str = "bigint") -> Column:
    """Parse a number and truncate toward zero, so ``2026.0`` and ``12.9`` become 2026 and 12."""
    return _parse_decimal(raw, "decimal(38,19)").try_cast(integer_type)


def clean_date(raw: Column) -> Column:
    """Parse an ISO date or timestamp, ``yyyyMMdd``, ``yyyy-MM``, or a dot- or slash-separated date.

    Dot- and slash-separated dates are parsed month first unless the first number exceeds 12.
    Timestamps keep their date part as written; any time zone offset is ignored.
    """
    date_pattern = _padded_match_pattern("|".join(_DATE_PATTERNS))
    normalized = F.rtrim(
        F.regexp_replace(raw, date_pattern, _ISO_DATE_REPLACEMENT), F.lit("-")
    )
    iso_date = F.when(raw.rlike(_full_match_pattern(_COMMON_DATE_PATTERN)), raw).when(
        raw.rlike(date_pattern), normalized
    )
    return iso_date.try_cast("date")


def clean_flag(raw: Column) -> Column:
    """Return true for ``TRUE_VALUES`` (case-insensitive), null for blanks and false otherwise."""
    return F.lower(clean_text(raw)).isin(*TRUE_VALUES)


def clean_option(raw: Column) -> Column:
    """Return whether an option field has any non-blank value, even ``False``. Never null."""
    return clean_text(raw).isNotNull()


def _parse_decimal(raw: Column, decimal_type: str) -> Column:
    number = F.when(raw.rlike(_full_match_pattern(_NUMBER)), raw).when(
        raw.rlike(_padded_match_pattern(_NUMBER)), strip(raw)
    )
    zero_on_underflow = F.when(raw.rlike(_padded_match_pattern(_UNDERFLOW_NUMBER)), 0)
    return F.coalesce(number.try_cast(decimal_type), zero_on_underflow)


def _full_match_pattern(pattern: str) -> str:
    """Build a full-match regex. Nearly all values take this fast path and skip stripping."""
    return rf"^(?:{pattern})\z"


def _padded_match_pattern(pattern: str) -> str:
    """Build a full-match regex that allows surrounding whitespace."""
    return rf"(?s)^\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"
