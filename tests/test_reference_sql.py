"""Every query with reference SQL returns exactly what the SQL states.

Runs on the smallest scale and on the copy of the tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

import oracle
from tidemark.plans import reference_sql, reference_sql_names

PLAN_MODULES = ["running", "windows", "lateness", "joins", "transforms", "tables", "text", "reports", "io"]


def plan_function(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"tidemark.plans.{module_name}")
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_reference_sql(spark, small_folder, odd_folder, name, which):
    folder = small_folder if which == "small" else odd_folder
    if not os.path.isdir(folder):
        pytest.skip(f"no {which} tables")
    con = oracle.duck(folder)
    result = plan_function(name)(spark, folder)
    assert oracle.diff(result, con, reference_sql(name)) == ""
