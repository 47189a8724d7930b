"""Spark session and lake layout helpers.

Every job writes into a *lake*: a root folder holding one table per
``<zone>/<source>`` (for example ``bronze/hl7`` or ``silver_unified/csv``),
plus ``_checkpoints/<name>`` for streaming progress. The root comes from the
session so that a cluster points all jobs at shared storage:

1. ``spark.clinical_lake.root`` when set;
2. otherwise a ``clinical_lake`` folder beside the session's checkpoint
   directory (``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``);
3. otherwise, in local mode only, a fresh temporary folder that also becomes
   the checkpoint directory. On a cluster an unset root is an error, since a
   machine-local folder is not visible to executors.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
import zipfile
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.clinical_lake.root"

# Hex strings of 128 characters are the HMAC key pads; keep them out of plans
# printed by explain() and out of the event log.
REDACTION_REGEX = "[0-9A-Fa-f]{128}"


def build_session(
    master: str | None = None,
    app_name: str = "clinical_lake",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the lake jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.redaction.string.regex": REDACTION_REGEX,
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.redaction.string.regex", REDACTION_REGEX)
    return spark


_SHIPPED: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python on executors (``mapInPandas``, grouped state)
    import it there. The archive is built in a temporary folder of the
    driver, once per application, and ``addPyFile`` serves it to every
    executor, so no shared folder is needed.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.TemporaryDirectory(prefix="clinical-lake-code-")
    archive = os.path.join(os.path.realpath(folder.name), "clinical_lake.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for parent, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(parent, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED[app] = folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when none is set yet, the one named
    by ``spark.checkpoint.dir``, else a folder in the configured lake root,
    else (local mode only) a temporary folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        root = spark.conf.get(LAKE_ROOT_CONF, None)
        if not folder and root:
            folder = root.rstrip("/") + "/_spark_checkpoints"
        if not folder:
            if not _is_local(spark):
                raise RuntimeError(
                    f"Set {LAKE_ROOT_CONF} or spark.checkpoint.dir to a shared folder; "
                    "a cluster cannot write the lake to a machine-local folder."
                )
            folder = tempfile.mkdtemp(prefix="clinical-lake-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master


def lake_root(spark: SparkSession) -> str:
    """Shared folder under which jobs place their lakes (see module doc)."""
    context_dir = ensure_checkpoint_dir(spark)
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    # The configured folder is stable across applications; the context's
    # own checkpoint folder adds a per-application subfolder.
    return (spark.conf.get("spark.checkpoint.dir", None) or context_dir).rstrip("/") + "/clinical_lake"


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake: ``<root>/<zone>/<source>``."""

    root: str
    fmt: str = "parquet"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str, fmt: str = "parquet") -> "Lake":
        """A new, empty lake for one run of job ``name``."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return cls(f"{lake_root(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:8]}", fmt)

    def path(self, zone: str, source: str) -> str:
        return f"{self.root}/{zone}/{source}"

    def checkpoint(self, name: str) -> str:
        """Streaming checkpoint folder, kept outside every table."""
        return f"{self.root}/_checkpoints/{name}"

    def exists(self, zone: str, source: str) -> bool:
        return table_exists(self.path(zone, source))


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path`` and the path as Hadoop knows it."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def table_exists(path: str) -> bool:
    """Whether a table folder, on any file system Spark can reach, holds data."""
    fs, where = hadoop_path(SparkSession.getActiveSession(), path)
    if not fs.exists(where):
        return False
    return any(not status.getPath().getName().startswith(("_", ".")) for status in fs.listStatus(where))


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
