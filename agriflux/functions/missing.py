"""Missing values: a reading is missing when it is null, and a double also when it is NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_missing(col: str | Column, floating: bool = False) -> Column:
    """True when the value is null, or NaN for a floating column; never null."""
    c = F.col(col) if isinstance(col, str) else col
    if floating:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_to_null(col: str | Column) -> Column:
    """The value, with NaN turned into null (Spark ranks NaN above every number)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def is_floating(data_type) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))
