"""Session settings the jobs rely on: a shared checkpoint folder and work folders under it."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Jobs cut lineage with reliable checkpoints there, so a lost executor never forces a
    recomputation from the source. The folder must be visible to every executor; the
    session has to name it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for a job's own tables under the checkpoint root.

    With `key`, the folder is stable across runs (used to resume); without it each call
    gets a fresh folder.
    """
    return f"{checkpoint_root(spark)}/staysort/{job}/{key or uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of `df` in the shared folder, computed once.

    The rows are cached while the checkpoint is written (otherwise Spark computes them
    once to count and again to write), and the cache is released afterwards: the
    returned frame reads the checkpoint files, so a lost executor costs a re-read, not a
    recomputation from the source.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    done = cached.checkpoint(eager=True)
    cached.unpersist()
    return done


def stored(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """Write `df` as Parquet to a fresh work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read. Each later use reads only the
    columns it needs, and Spark knows the table's size when it plans a join. `compression` names a
    codec other than the session's.
    """
    return _written(df, work_dir(df.sparkSession, job), compression)


@contextmanager
def passing(df: DataFrame, job: str, compression: str | None = None) -> Iterator[DataFrame]:
    """`stored` for a table that is only read inside the `with` block, and removed after it.

    What is made from the table has to be written or collected before the block ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    try:
        yield _written(df, path, compression)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, path: str, compression: str | None) -> DataFrame:
    """Once the table is there, nothing reads the shuffle files behind it, so Spark removes them
    at once and not only when the driver next collects garbage."""
    with shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_cleanup_lock = threading.Lock()
#: Per session: how many tables are being written, and the setting from before the first of them.
_cleanups: dict[SparkSession, tuple[int, str]] = {}


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have shuffle files removed at once. Tables may be written side by side: the last to end
    restores the setting that the first one found."""
    with _cleanup_lock:
        writing, before = _cleanups.get(spark, (0, spark.conf.get(SHUFFLE_CLEANUP_CONF)))
        _cleanups[spark] = writing + 1, before
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            writing, before = _cleanups.pop(spark)
            if writing > 1:
                _cleanups[spark] = writing - 1, before
            else:
                spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
