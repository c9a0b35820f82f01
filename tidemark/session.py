"""Session set-up and shared working folders.

Every job in this package expresses its work as DataFrame plans; the session
settings here only make the planner's choices safe at scale: adaptive query
execution (runtime coalescing, skew-join splitting, size-checked broadcast
conversion) and UTC as the session time zone so that hour buckets and window
bounds never depend on the machine's zone.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files of frames that are no longer used.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SHUFFLE_PARTS = 1000
# What a task reads at most of a shuffle, and of splittable files.
SHUFFLE_BYTES = "16m"
FILE_BYTES = "32m"


def build_session(
    app_name: str = "tidemark",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on (idempotent)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Adaptive execution joins small shuffle partitions but never splits those of a sort, so
    # shuffles start with many: what a task sorts then stays the same as tables grow.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(SHUFFLE_PARTS))
    # Rows take many times these sizes in the memory of a task that sorts or groups them.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES)
    spark.conf.set("spark.sql.files.maxPartitionBytes", FILE_BYTES)
    # A stream of small files lists each file of a batch; one task a file would take far longer.
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(2 * spark.sparkContext.defaultParallelism)
    )
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Folder that every executor can reach, for checkpoints and job outputs.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh private folder, which is then
    recorded as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared root."""
    path = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return its folder."""
    root = shared_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Functions that run Python inside tasks reference code of this package;
    the package is zipped on the driver and distributed with ``addPyFile``,
    as ``--py-files`` would.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tidemark-pkg-"), "tidemark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df):
    """Cut the lineage of ``df`` by writing it to the checkpoint folder.

    Used between steps that each read the previous step twice (once for the
    rows, once for per-bucket totals): without it every step would
    recompute all earlier ones.  The checkpoint is reliable (it survives
    lost executors) and keeps the frame's partitioning, so the next step on
    the same keys needs no new shuffle.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
