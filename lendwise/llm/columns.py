"""Column names as Spark's expressions need them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quoted_columns(df: DataFrame) -> list[str]:
    """The names of all columns in backquotes, so that ``meta.lang`` is a column and not a field of ``meta``."""
    return [f"`{name.replace('`', '``')}`" for name in df.columns]
