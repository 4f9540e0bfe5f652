"""Session settings and the shared work folder.

Jobs that write intermediate tables (staging batches, warehouse batches,
stream checkpoints) put them below the folder named by the session setting
``spark.checkpoint.dir``.  On a cluster that setting must name shared storage
that every executor can reach; it is never replaced by a machine-local folder.
Only a local-mode session without the setting gets a scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library expects; callers on a cluster add their
# own sizing (shuffle partitions, executor memory) on top.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tillstar", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings this library relies on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local-mode session gets a new scratch folder, which is
    also registered as its checkpoint folder; a cluster session raises, since
    a folder on the driver's disk would not be visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tillstar jobs")
    root = tempfile.mkdtemp(prefix="tillstar-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tillstar-{label}-{uuid.uuid4().hex[:12]}"


#: Write options for staging rows.  They compress to some 25 bytes each, and only whole row groups can go to different tasks.
SMALL_GROUPS = {"parquet.block.row.count.limit": "50000"}


def materialize(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage.

    Used where several jobs must see exactly the same rows (id assignment,
    batch loads) without recomputing the joins that produced them.
    """
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def small_reads(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Let tasks of jobs run in this block read at most ``size`` of a table's files each.

    For work that takes long for each stored byte.  With Spark's usual 128 MB, a table that
    compresses well gives fewer tasks than there are cores, and a filter leaves some of them idle.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


_OWN_FOLDERS: set[str] = set()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new workspace that this process may later give to :func:`remove_scratch`."""
    path = new_workspace(spark, label)
    _OWN_FOLDERS.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder made by :func:`scratch_folder` in this process; refuse any other path."""
    if path not in _OWN_FOLDERS:
        raise ValueError(f"not a scratch folder of this run: {path}")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _OWN_FOLDERS.discard(path)
