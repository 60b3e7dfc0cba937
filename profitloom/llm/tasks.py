"""Helpers for running Python in Spark tasks on Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_SLICE_BYTES = 2 << 20
_SLICE_ROWS = 2048
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a batch size.

    Several copies of each batch are held off-heap and in the Python worker. At Spark's default batch size, text data
    would use hundreds of megabytes per core.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_SLICE_BYTES * 3 // 4))


def split_batches[Batch: (pa.RecordBatch, pa.Array)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    """Recursively halve batches until each fits the size limit or has a single row. Empty batches are skipped."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
            yield from split_batches(
                [batch.slice(0, len(batch) // 2), batch.slice(len(batch) // 2)]
            )
        elif len(batch):
            yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of the batches as tuples of Python values."""
    for batch in split_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def transform_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches and return its tuples as a DataFrame with the given DDL schema."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in func(batches):
            rows.append(row)
            buffered_bytes += _estimate_row_bytes(row)
            if buffered_bytes >= _SLICE_BYTES or len(rows) == _SLICE_ROWS:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
        _release_memory()

    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def transform_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each row's values as positional arguments."""
    return transform_batches(
        df,
        lambda batches: (out for row in iter_rows(batches) for out in func(*row)),
        schema,
    )


def make_text_udf(
    func: Callable[[list[str]], Iterable[tuple]], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps a text column to a struct column.

    ``func`` must return one tuple per text, and receives nulls as empty strings.
    """
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            yield pa.array(
                list(func([text or "" for text in texts.to_pylist()])), row_type
            )
        _release_memory()

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(run, schema)


def _estimate_row_bytes(values: Iterable) -> int:
    """Estimate a row's size from the lengths of its strings, bytes and lists, recursing into lists of tuples."""
    size = 0
    for value in values:
        if isinstance(value, str | bytes | list):
            size += len(value)
            if value and isinstance(value[0], tuple):
                size += sum(map(_estimate_row_bytes, value))
    return size


def _release_memory() -> None:
    """Release unused Arrow memory, since reused workers would otherwise retain the peak allocation of earlier tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
