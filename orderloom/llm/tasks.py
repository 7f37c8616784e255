"""Helpers for running vectorized Arrow code in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import ctypes
import io
import platform
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from orderloom.llm.arrays import batch_slices
from orderloom.operators.sizes import (
    MEGABYTE,
    REPARTITION_MAX_BYTES,
    estimate_size_bytes,
)
from orderloom.sources.folders import HadoopPath, ScratchFolder

Columns = Mapping[str, Sequence]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * MEGABYTE
SAMPLE_HASH_RANGE = 1 << 48

_CONTEXTS_WITH_LIBRARY = weakref.WeakSet()


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size if none is configured."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip this library to the shared folder so executors can import it without installing it."""
    sc = spark.sparkContext
    if sc in _CONTEXTS_WITH_LIBRARY:
        return
    package = Path(__file__).parents[1]
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        zip_path = HadoopPath(
            spark, f"{ScratchFolder(spark).path}/{package.name}-tasks.zip"
        )
        zip_path.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_path.absolute())
    _CONTEXTS_WITH_LIBRARY.add(sc)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and repairing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def text_sample_hash() -> Column:
    """Hash ``text`` into ``[0, SAMPLE_HASH_RANGE)`` for deterministic sampling."""
    return F.pmod(F.xxhash64("text"), F.lit(SAMPLE_HASH_RANGE))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text())


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a medium-sized input that has too few splits. Large inputs are never shuffled."""
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // MEGABYTE
    )
    if (
        num_tasks < 2
        or size_bytes > REPARTITION_MAX_BYTES
        or len(df.inputFiles()) >= num_tasks
    ):
        return df
    return df.repartition(num_tasks)


def slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = MEGABYTE, row_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` of ``text`` each.

    A longer text gets its own slice. ``row_bytes`` is a per-row overhead added to the text size.
    """
    for batch in batches:
        for row_slice in batch_slices(
            pc.binary_length(batch["text"]).to_numpy() + row_bytes, slice_bytes
        ):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to array or list."""
    prepare_tasks(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = MEGABYTE,
    row_bytes: int = 0,
) -> DataFrame:
    """Apply ``func`` to each slice of rows. It may return any number of output rows."""
    return map_partitions(
        df, lambda batches: map(func, slices(batches, slice_bytes, row_bytes)), schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which returns one value per text in a slice.

    The first argument is the text column, which must not be null. Columns not passed to the UDF
    stay in the JVM.
    """
    prepare_tasks(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(columns: Sequence[pa.Array]) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice in batch_slices(
            pc.binary_length(columns[0]).to_numpy(), MEGABYTE
        ):
            chunks.append(
                pa.array(func(*(column[row_slice] for column in columns)), arrow_type)
            )
        return pa.concat_arrays(chunks)

    def process_partition(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            yield process_batch(columns if isinstance(columns, tuple) else [columns])
        _release_memory()

    return F.arrow_udf(process_partition, return_type)


def _release_memory() -> None:
    """Return freed memory to the OS after a task, as idle workers count toward executor memory."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
