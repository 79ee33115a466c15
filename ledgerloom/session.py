"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on.  Adaptive execution re-plans joins at run
# time and splits skewed shuffle partitions; the session zone keeps audit
# timestamps in UTC.  Reports are built from many DataFrame steps, and
# capturing a Python call site on every step doubles the time to build a
# plan, so that debugging aid is switched off.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


# Written tables hold many keys and hashes, which zstd packs into little more than half of what snappy needs.
COMPRESSION = "zstd"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set what a running session can still change; the rest belongs in the session's builder."""
    for k, v in RECOMMENDED_CONF.items():
        if spark.conf.isModifiable(k):
            spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there so that every executor can
    read them after another one is lost.  In local mode, where no such folder
    is configured, a fresh folder is made and registered as the checkpoint
    folder; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir() or found
    if found:
        return found.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ledgerloom-")
        sc.setCheckpointDir(folder)
        return (sc.getCheckpointDir() or folder).rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; ledgerloom needs a shared folder for its tables")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name under the shared root that no other run uses."""
    return f"{checkpoint_root(spark)}/ledgerloom/{purpose}/{uuid.uuid4().hex}"


# How tables are written.  Spark keeps the shuffle files of a finished query until the driver's
# garbage collector happens to find them unused, so a job that writes one table after another
# would hold the shuffles of all of them.  Ledger rows are many times wider in memory than in a
# shuffle; smaller partitions are sorted there instead of being spilled to disk.
WRITING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


@contextmanager
def writing(spark: SparkSession, **more: str) -> Iterator[None]:
    """Queries that are built and run inside remove their shuffle files when they end; ``more`` are settings of theirs."""
    conf = WRITING_CONF | more
    before = {k: spark.conf.get(k) for k in conf if spark.conf.isModifiable(k)}
    try:
        for k in before:
            spark.conf.set(k, conf[k])
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


# Folders that ``stored`` made within the innermost ``temporary_tables``.
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that ``stored`` writes inside are removed at the end, but for those it is told to keep."""
    folders: list[str] = []
    outer = _TEMPORARY.set(folders)
    try:
        yield
    finally:
        _TEMPORARY.reset(outer)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(rows: DataFrame, purpose: str, *more: DataFrame, keep: bool = False, **conf: str) -> DataFrame:
    """Rows that several steps use, written to the shared work folder and read back (runs one job).

    ``more`` rows with the same columns are added by jobs of their own, so that
    the shuffle files of one are gone before the next begins.  ``keep`` tells
    that the table outlives ``temporary_tables``.
    """
    folder = new_work_folder(rows.sparkSession, purpose)
    temporary = _TEMPORARY.get()
    if temporary is not None and not keep:
        temporary.append(folder)
    for part in (rows, *more):
        with writing(rows.sparkSession, **conf):
            part.write.mode("append").option("compression", COMPRESSION).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
