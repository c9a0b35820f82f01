"""Writing readings into a relational table over JDBC.

Rows are first written to a staging table in batches (``batchsize``), which
a failed attempt can simply overwrite.  One transaction then moves them into
the target and records the load's name in a table of finished loads.  A retry
looks the name up first, so it never inserts a row twice, even if the answer
to an earlier commit was lost.  The staging table is dropped afterwards, on its
own: some databases commit at once when a table is dropped.  Needs the
database's JDBC driver on the class path.
"""

from __future__ import annotations

import time
import uuid
import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TARGET_DDL = "CREATE TABLE {table} (id VARCHAR(64), ts BIGINT, vc INT)"
LOADS_DDL = "CREATE TABLE {table}_loads (load_name VARCHAR(200) PRIMARY KEY)"


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _retry(action: Callable[[], None], retries: int, backoff_seconds: float) -> None:
    for attempt in range(retries + 1):
        try:
            return action()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_seconds)


def move_once(connect: Callable, table: str, staging: str) -> None:
    """Move the rows of ``staging`` into ``table`` unless that has been done.

    ``connect`` opens a JDBC connection.  The target and the table of finished
    loads (see ``TARGET_DDL``, ``LOADS_DDL``) must exist.
    """
    connection = connect()
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        done = statement.executeQuery(f"SELECT load_name FROM {table}_loads WHERE load_name = '{staging}'").next()
        if not done:
            statement.executeUpdate(f"INSERT INTO {table}_loads (load_name) VALUES ('{staging}')")
            statement.executeUpdate(f"INSERT INTO {table} (id, ts, vc) SELECT id, ts, vc FROM {staging}")
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def drop_staging(connect: Callable, staging: str) -> None:
    """Drop a staging table; a failure leaves it behind but does not undo the load."""
    try:
        connection = connect()
        try:
            connection.createStatement().executeUpdate(f"DROP TABLE {staging}")
        finally:
            connection.close()
    except Exception as error:
        warnings.warn(f"staging table {staging} is left behind: {error}", stacklevel=2)


def write_readings(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 100,
    retries: int = 3,
    backoff_seconds: float = 3.0,
) -> None:
    """Insert (id, ts, vc) of every row of ``df`` into ``table`` once."""
    props = dict(properties or {})
    staging = f"{table}_load_{uuid.uuid4().hex[:8]}"
    writer = df.select("id", "ts", "vc").write.mode("overwrite").option("batchsize", batch_size)
    connect = lambda: _connection(spark, url, props)
    _retry(lambda: writer.jdbc(url, staging, properties=props), retries, backoff_seconds)
    _retry(lambda: move_once(connect, table, staging), retries, backoff_seconds)
    drop_staging(connect, staging)
