"""Jobs over a folder of sensor tables, one function per query.

Each job takes ``(spark, folder)`` and returns a DataFrame.  Where a query's
result can be stated in plain SQL, a ``<query>.sql`` file beside these
modules holds that statement for DuckDB over the same tables (each table
registered as a view under its own name); the tests compare the two.
"""

from __future__ import annotations

from importlib import resources

from ..functions.scalars import UNICODE_DIGIT_VALUES, UNICODE_DIGITS


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )


def with_digit_table(sql: str) -> str:
    """Fill the Unicode digit table into reference SQL."""
    return sql.replace("{unicode_digits}", UNICODE_DIGITS).replace("{unicode_digit_values}", UNICODE_DIGIT_VALUES)


def reference_sql(name: str) -> str:
    """The reference SQL of ``name``."""
    return with_digit_table(resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8"))
