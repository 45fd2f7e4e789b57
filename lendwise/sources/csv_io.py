"""Headed CSV as an exchange format for bars, rate panels and allocations.

Writes carry one header row and no index column, and overwrite the target
folder. Reads always use a declared schema. Every value reads back as it was:
NULL is written as ``\\N``, white space is kept, quotes are doubled, and doubles are
printed with enough digits. In texts a line feed becomes ``\\n``, a carriage return ``\\r``
and a backslash ``\\b``, so every row is one line and Spark can split large files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT = {"header": True, "nullValue": "\\N", "quote": '"', "escape": '"',
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
          "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

#: What stands for characters that would break a line, and for the backslash itself.
ESCAPES = {"\\": "\\b", "\n": "\\n", "\r": "\\r"}


def on_one_line(text: Column) -> Column:
    """The text with line breaks and backslashes escaped."""
    for plain, escaped in ESCAPES.items():  # the backslash comes first
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def as_it_was(text: Column) -> Column:
    """The text that ``on_one_line`` made this one from."""
    for plain, escaped in reversed(ESCAPES.items()):  # the backslash comes last
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col("`" + f.name.replace("`", "``") + "`"))
                           for f in df.schema if isinstance(f.dataType, T.StringType)})


def write_csv_table(df: DataFrame, path: str, order_by=None) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order give the rows in that order without funnelling
    the table through one task.
    """
    if order_by:
        df = df.orderBy(*order_by)
    _texts(df, on_one_line).write.mode("overwrite").options(**FORMAT).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV at ``path`` with the declared ``schema``."""
    return _texts(spark.read.schema(schema).options(**FORMAT, mode="FAILFAST").csv(path), as_it_was)
