"""User functions registered by name, callable from SQL and DataFrames.

The string hash is registered as a SQL function whose body is a Spark SQL
expression, so calls stay in the JVM and in generated code; no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .scalars import JAVA_STRING_HASH_SQL

STRING_HASH_FUNCTION = "string_hash32"


def register_string_hash(spark: SparkSession, name: str = STRING_HASH_FUNCTION) -> str:
    """Register ``name(s STRING) RETURNS INT`` for the session; returns name."""
    body = JAVA_STRING_HASH_SQL.format(s="s")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {body}")
    return name


def call_string_hash(col: Column | str, name: str = STRING_HASH_FUNCTION) -> Column:
    """Call the registered hash function through the DataFrame API."""
    return F.call_function(name, F.col(col) if isinstance(col, str) else col)
