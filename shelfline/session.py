"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfline.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Duplicate keys are valid JSON (the last value is used), but Spark rejects them by default.
JOB_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a session for the CLI or a script. The library also works with any other session."""
    builder = SparkSession.builder.appName("shelfline").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # A run issues dozens of short queries, so per-query overhead matters: skip call site
            # capture, cache generated code, and compile it against the local classpath.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            **JOB_SETTINGS,
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, until the ``with`` block exits."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder,
    which is removed when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelfline-")
        Location.of(spark, f"file://{folder}").remove_at_exit()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/shelfline-{uuid.uuid4().hex}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    # toDF assigns new expression IDs to the columns, so the result can be joined to its source.
    return frame.toDF(*frame.columns).checkpoint()


def materialize_to_parquet(frame: DataFrame, **options: object) -> DataFrame:
    """Like ``checkpoint_dataframe``, but use Parquet for column pruning and predicate pushdown.

    ``options`` are passed to the writer. The files are removed when the application exits.
    """
    spark = frame.sparkSession
    scratch_path = new_scratch_path(spark)
    frame.write.options(**options).parquet(scratch_path)
    Location.of(spark, scratch_path).remove_at_exit()
    return spark.read.schema(frame.schema).parquet(scratch_path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def attempt_concurrently(spark: SparkSession, *actions: Callable) -> list[Future]:
    """Run independent Spark actions concurrently and wait for all of them, even if some fail."""
    with ThreadPoolExecutor(len(actions)) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Like ``attempt_concurrently``, but return the results or raise the first exception."""
    return [future.result() for future in attempt_concurrently(spark, *actions)]
