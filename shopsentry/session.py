"""Session settings, the shared work folder, and file-system checks.

Jobs write their intermediate and output tables under the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage (HDFS,
S3, ...). The library reads that setting and never invents a local folder.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession

# Settings a job session should carry: adaptive execution (partition
# coalescing and skew splitting, about 256 MB per reducer so layer files come
# out near that size), UTC, the RocksDB state store for streaming
# aggregations whose state can outgrow executor memory, and no web UI for
# jobs that run unattended (pass conf={"spark.ui.enabled": "true"} to watch).
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def build_session(
    app_name: str = "shopsentry", master: str | None = None, conf: dict | None = None
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work root for one run."""
    return f"{checkpoint_root(spark)}/shopsentry/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared work root
    and read back: cuts the lineage with files that survive lost executors.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and folder, as table locations need it."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing file (not a folder)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def listed_days(spark: SparkSession, root: str) -> list[str]:
    """Days of the ``dt=<day>`` folders directly under ``root``, sorted."""
    if not path_exists(spark, root):
        return []
    fs, p = _fs_path(spark, root)
    days = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("dt="):
            days.append(name[3:])
    return sorted(days)


def validate_day(dt: str) -> str:
    """``dt`` if it is ``yyyy-MM-dd`` naming a real date, else ``ValueError``."""
    if not isinstance(dt, str) or not _DAY.match(dt):
        raise ValueError(f"dt must be yyyy-MM-dd, got {dt!r}")
    try:
        datetime.strptime(dt, "%Y-%m-%d")
    except ValueError as e:
        raise ValueError(f"dt does not name a real date: {dt!r}") from e
    return dt


def observed(obs: Observation) -> dict:
    """Metrics of an observation after its action ran, ``{}`` if none.

    Adaptive execution skips an observed step whose input it has proved
    empty; such a step reports no metrics at all, which means no rows.
    """
    if obs._jo.getRow().length() == 0:
        return {}
    return obs.get


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal (paths, comments)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
