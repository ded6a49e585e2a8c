"""One spelling for field names, so that ``Entry_No``, ``Entry No`` and ``entry-no`` meet."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldomart.functions.cleaning import WHITE_SPACE, strip

# Characters that become an underscore.
_SEPARATORS = " -./"
# The version tag that OData adds to every record, and its normalized name.
_ETAG = ("@odata.etag", "odata_etag")


def normalize_name(name: str) -> str:
    """Normalize the name of a DataFrame column."""
    underscores = str.maketrans(_SEPARATORS, "_" * len(_SEPARATORS))
    return name.strip(WHITE_SPACE).replace(*_ETAG).translate(underscores).lower()


def normalized_name(name: Column) -> Column:
    """Normalize names that arrive as data: the keys of a record or the header of a sheet."""
    name = F.replace(strip(name), *map(F.lit, _ETAG))
    underscore = F.lit("_")
    for separator in _SEPARATORS:
        name = F.replace(name, F.lit(separator), underscore)
    return F.lower(name)


def quote_identifier(name: str) -> str:
    """Any column name as SQL reads it."""
    return "`" + name.replace("`", "``") + "`"


def to_schema_ddl(types: Mapping[str, str]) -> str:
    """Column types by name as a schema for a reader."""
    return ", ".join(f"{quote_identifier(name)} {kind}" for name, kind in types.items())
