"""Plan properties of every job: no row-at-a-time Python, pruned scans.

Python runs in tasks only where the job is user code by definition (the
mapper with per-task resources); everything else must stay in the JVM.
"""

from __future__ import annotations

import importlib
import inspect

import pytest
from pyspark.sql import functions as F

from tidemark.session import configure

MODULES = ["running", "windows", "lateness", "joins", "transforms", "tables", "text", "reports"]
PYTHON_BY_DESIGN = {"map_with_lifecycle"}


def jobs():
    found = []
    for m in MODULES:
        module = importlib.import_module(f"tidemark.plans.{m}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = inspect.signature(fn).parameters
            required = [p for p in params.values() if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "folder"]:
                found.append((name, fn))
    return found


@pytest.mark.parametrize("name,fn", jobs(), ids=[n for n, _ in jobs()])
def test_plan_stays_in_the_jvm(spark, small_folder, name, fn):
    plan = fn(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_BY_DESIGN:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_projection_and_filter_reach_the_scan(spark, small_folder):
    from tidemark.plans import transforms

    plan = transforms.filter_rows(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,wl-00-00001)]" in plan
    assert "ReadSchema: struct<seq:bigint,id:string,ts:bigint,vc:int>" in plan


def test_a_task_takes_a_small_part_of_a_large_shuffle(spark):
    rows = configure(spark).range(0, 16_000_000, 1, 4).select(F.xxhash64("id").alias("value")).repartition("value")
    largest = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 2_000_000


def test_a_task_takes_a_small_part_of_a_large_file(spark, tmp_path):
    path = str(tmp_path / "values")
    numbers = configure(spark).range(0, 6_000_000, 1, 1).select(F.xxhash64("id").alias("value"))
    numbers.write.option("parquet.block.size", 1 << 22).parquet(path)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
