"""Text lines and numbers are taken exactly as written."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions.scalars import strict_integer


def test_a_number_followed_by_a_line_end_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",)], "value string")
    assert [r[0] for r in rows.select(strict_integer(F.col("value"), "int")).collect()] == [12, None, None]
