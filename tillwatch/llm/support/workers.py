"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, posexplode

import tillwatch
from tillwatch.sources.files import join_path, write_bytes
from tillwatch.sources.workspace import get_shared_folder

SLICE_BYTES = 2 * 1024 * 1024
SLICE_ROWS = 2048
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "tillwatch-modules.zip"

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and lower the Arrow batch size, unless the session already sets it.

    Several copies of each batch are held off-heap and in Python, and dominate that memory at Spark's 64 MB default.
    """
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * SLICE_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed. Not needed when run from an archive."""
    sc = spark.sparkContext
    package_dir = Path(tillwatch.__file__).parent
    if not package_dir.is_dir() or any(
        path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = join_path(get_shared_folder(spark), _ARCHIVE_NAME)
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about `SLICE_BYTES` of text or token ids (plus at most one longer text), or `SLICE_ROWS` rows."""
    sizes = (
        pc.multiply(pc.list_value_length(texts), 4)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    ends = np.cumsum(
        np.maximum(sizes.fill_null(0).to_numpy(), SLICE_BYTES // SLICE_ROWS),
        dtype=np.int64,
    )
    # Split evenly to avoid a tiny final slice when a batch is just over a multiple of the target size.
    slice_ids = (
        (ends - 1)
        * max(1, round(ends.max(initial=0) / SLICE_BYTES))
        // ends.max(initial=1)
    )
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(bounds) if stop > start)


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    text_col: Column | str,
    *other_cols: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF to slices of `text_col` and the corresponding rows of `other_cols`."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))
        _release_memory()

    prepare_workers(SparkSession.active())
    # Mark as nondeterministic so Spark does not inline the UDF into a filter or later step and evaluate it twice.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        text_col, *other_cols
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, preparing the workers first and releasing unused memory afterwards."""

    def process_batches(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def _release_memory() -> None:
    """Release unused pool memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], Mapping[str, np.ndarray]]
) -> dict[str, np.ndarray]:
    """Reduce each partition to named arrays with `func`, then flatten them and sum element-wise by name.

    The sums are computed in a shuffle, so the driver collects one copy of each array regardless of the task count.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        for name, values in func(batches).items():
            yield pa.record_batch(
                {"name": [name], "values": [values.ravel().astype(np.float64)]}
            )

    exploded_df = map_batches(
        df, aggregate_partition, "name string, values array<double>"
    ).select("name", posexplode("values"))
    sums = (
        exploded_df.groupBy("name", "pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .sort_by("pos")
    )
    arrays = sums.group_by("name", use_threads=False).aggregate([("total", "list")])
    return {
        name.as_py(): totals.values.to_numpy()
        for name, totals in zip(arrays["name"], arrays["total_list"])
    }
