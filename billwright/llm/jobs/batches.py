"""Helpers for running Python functions on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billwright.cluster.partitioning import repartition_by_hash

# Sized so that the arrays derived from a slice fit in the CPU cache.
SLICE_BYTES, SLICE_ROWS = 1 << 18, 4096

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Built = TypeVar("Built")
Columns = Sequence[Any]


def to_valid_utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    end_offsets = np.cumsum(
        np.maximum(sizes, SLICE_BYTES // SLICE_ROWS), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        max_offset = (end_offsets[start - 1] if start else 0) + max_bytes
        stop = max(int(np.searchsorted(end_offsets, max_offset, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of non-null, valid UTF-8 text."""
    _limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, max_bytes):
                yield func(texts[row_slice])

    # Mark as nondeterministic so Spark doesn't inline the UDF into a later filter and run it twice.
    return apply_to_slices.asNondeterministic()(to_valid_utf8(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the schema's columns as arrays or lists."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for columns in func(batches):
            buffer.append(pa.record_batch(list(columns), schema=arrow_schema))
            buffered_bytes += buffer[-1].get_total_buffer_size() + 1024
            if buffered_bytes >= SLICE_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.mapInArrow(apply_to_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. Groups must be bounded in size, with non-null integer keys.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        group_batches, current_key = [], None
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            ).tolist()
            for start, stop in zip([0, *boundaries], [*boundaries, len(batch)]):
                if group_batches and key_values[start].tolist() != current_key:
                    yield func(pa.concat_batches(group_batches))
                    group_batches = []
                group_batches.append(batch[start:stop])
                current_key = key_values[start].tolist()
        if group_batches:
            yield func(pa.concat_batches(group_batches))

    return map_batches(
        repartition_by_hash(df, *keys).sortWithinPartitions(*keys),
        apply_to_groups,
        schema,
    )


def broadcast_lazy_factory(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that lazily builds and caches the object per worker.

    The arguments must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, since several copies of each batch are held in memory."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
