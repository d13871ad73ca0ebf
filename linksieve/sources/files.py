"""Atomic writes and scratch space on any Hadoop file system.

Output is never overwritten. It is written to a hidden staging path and then renamed, so a path
either holds a complete result or does not exist, and a restarted job can tell what work remains.
This requires a single writer per path and a file system with atomic directory renames.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from linksieve.concurrency import map_concurrently, is_local_mode

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Spark's partition name for null or empty values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def parent_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted, non-hidden entry names, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one string to avoid a Py4J call per entry, since a long-lived table can
    # have many thousands of entries.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    names = (path.rpartition("/")[2] for path in listing.splitlines())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_partition_numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Return the values of a directory's ``<name>=<number>`` partitions in ascending order."""
    partition_specs = (child.partition("=") for child in children(spark, folder))
    return sorted(int(value) for key, _, value in partition_specs if key == name)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and will not be overwritten")


@contextmanager
def draft_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique hidden staging path in ``folder`` and delete anything left there on exit."""
    staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, staging_path)
    try:
        yield staging_path
    finally:
        fs.delete(hadoop_path, True)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Commit completed output by renaming the staging path ``draft`` to ``path``."""
    require_absent(spark, path)
    fs, source = _resolve_path(spark, draft)
    _, target = _resolve_path(spark, path)
    fs.mkdirs(fs.makeQualified(target).getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not rename {draft} to {path}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` if the block succeeds."""
    require_absent(spark, path)
    with draft_in(spark, parent_path(spark, path)) as staging_path:
        yield staging_path
        publish(spark, staging_path, path)


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Atomically write a DataFrame to a new Parquet directory."""
    with publishing(rows.sparkSession, path) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)


def write_tables(spark: SparkSession, folder: str, **writers: DataFrameWriter) -> None:
    """Write several Parquet tables concurrently, as subdirectories of one new directory."""
    with publishing(spark, folder) as staging_path:
        map_concurrently(
            spark, lambda key: writers[key].parquet(f"{staging_path}/{key}"), writers
        )


def write_json(spark: SparkSession, value: Any, path: str) -> None:
    """Atomically write a small value to a new JSON file."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _resolve_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    On a cluster, set ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linksieve-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the shared checkpoint directory.

    It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there
    is no active scope.
    """
    folder = f"{shared_folder(spark)}/linksieve-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if scope := _scratch_scope.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in a block or decorated function when it exits."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the data only if it really is small.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lost partitions are recomputed.

    The cache is materialized eagerly so query plans in the block have accurate size statistics.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
