"""Numeric conversions of the export.

Casts never wrap and never fail the job: a value outside the target range
becomes null, whatever the session's ANSI setting.  Numbers are truncated
toward zero.  Text inputs are accepted in plain decimal notation (surrounding
blanks allowed, a fraction dropped); anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# Plain decimal text: optional sign, digits, optional fraction.
_DECIMAL_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"


def _integral(c: Column, input_type: DataType | None, target: str) -> Column:
    if isinstance(input_type, StringType):
        whole = F.regexp_extract(c, _DECIMAL_TEXT, 1)
        return F.when(c.rlike(_DECIMAL_TEXT), whole.try_cast(target))
    return c.try_cast(target)


def to_bigint(c: Column, input_type: DataType | None = None) -> Column:
    """64-bit integer: truncated toward zero, null when out of range."""
    return _integral(c, input_type, "bigint")


def to_int(c: Column, input_type: DataType | None = None) -> Column:
    """32-bit integer: truncated toward zero, null when out of range."""
    return _integral(c, input_type, "int")


def to_double(c: Column, input_type: DataType | None = None) -> Column:
    """Nearest double; signs kept, null stays null."""
    if isinstance(input_type, StringType):
        return F.trim(c).try_cast("double")
    return c.try_cast("double")
