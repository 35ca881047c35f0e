"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.files import Location, join_path, temporary_folder

MaterializeFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session on a single machine may go without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        is_local = sc.master.split("[")[0] == "local"
        if not configured_dir and not is_local:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: Location | None, *parts: str
) -> str:
    """Return a path under `output_dir`, or under a unique subfolder of the shared folder if it is None."""
    root = (
        join_path(get_shared_folder(spark), f"output-{uuid.uuid4().hex}")
        if output_dir is None
        else output_dir
    )
    return join_path(root, *parts)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so downstream steps can reuse it without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet. Unlike `checkpoint`, this provides size statistics and column pruning."""
    spark = rows.sparkSession
    path = join_path(folder or get_shared_folder(spark), f"table-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a variant of `written` for multi-step jobs that writes temporary tables, deleted on exit.

    Within the block, each step's shuffle files are deleted as soon as its table is written, so peak shuffle
    disk usage is that of the largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with temporary_folder(spark, get_shared_folder(spark)) as folder:
            yield partial(written, folder=folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
