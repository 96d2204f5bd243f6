"""JSON text columns of the export, parsed with Spark's own JSON reader.

Lists become ``array<string>``: strings are unquoted, numbers, booleans,
objects and nested lists keep their compact JSON text, JSON null stays a null
element.  Single quotes are accepted and text after a complete value is
ignored.  Anything that is not a list (a scalar, an object, truncated text,
empty text) gives null for that column only; the row is kept.

The targeting multimap becomes ``map<string, array<string>>`` with entries as
written (case kept, repeated keys kept).  One value that is not a list or null
makes the whole map null; use the raw-text variant of the layout to keep it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

LIST_TYPE = ArrayType(StringType())
MULTIMAP_TYPE = MapType(StringType(), ArrayType(StringType()))


def parse_json_list(c: Column) -> Column:
    """JSON list text to ``array<string>``; null when the text is not a list."""
    return F.from_json(c, LIST_TYPE)


def parse_json_multimap(c: Column) -> Column:
    """JSON object of lists to ``map<string, array<string>>``; null when any value is not a list or null."""
    return F.from_json(c, MULTIMAP_TYPE)


def lost_in_parsing(text: Column, parsed: Column) -> Column:
    """True where text is present but its parsed value is null."""
    return text.isNotNull() & parsed.isNull()
