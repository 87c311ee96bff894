"""Apply Python functions to a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from liftframe.llm.arrays import chunk_by_size
from liftframe.llm.documents import text_or_empty

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Intermediate arrays are tens of times larger than the texts; at this size they fit in CPU cache.
_SLICE_BYTES = 256 * 1024

# The JVM and Python hold several off-heap copies of each batch. At Spark's default limit, that
# adds up to hundreds of megabytes per running task.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 * 2**20


def map_text_batches(
    func: Callable[..., pa.Array | Sequence],
    return_type: str,
    *extra_columns: Column,
    text: Column | str = "text",
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to batches of texts as an Arrow UDF, returning a column of ``return_type``.

    ``func`` receives a list of UTF-8 encoded texts and an Arrow array for each extra column. The
    texts total at most ``slice_bytes``, unless there is only one. Also sets ``BATCH_BYTES_CONF`` on
    the active session if it is not already set.
    """
    conf = SparkSession.active().conf
    conf.set(BATCH_BYTES_CONF, conf.get(BATCH_BYTES_CONF, str(_MAX_BATCH_BYTES)))
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in chunk_by_size(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                values = func(
                    texts[row_slice].to_pylist(),
                    *[array[row_slice] for array in extra_arrays],
                )
                is_arrow = isinstance(values, pa.Array)
                yield (
                    values.cast(arrow_type)
                    if is_arrow
                    else pa.array(values, arrow_type)
                )
        # The Python worker is reused across tasks and would otherwise hold this memory in later stages.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, spark_type)(
        text_or_empty(text).cast("binary"), *extra_columns
    )


def map_row_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``func``, which returns output columns by name, to record batches bounded by ``data`` size."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_by_size(
                pc.binary_length(batch["data"]).to_numpy(), _SLICE_BYTES
            ):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column of the same name."""
    field_names = docs.select(struct_column).schema[0].dataType.names
    return docs.withColumns({name: struct_column[name] for name in field_names})
