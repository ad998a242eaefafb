"""Exact substring deduplication across a corpus using a distributed merge sort of suffixes.

A sparse suffix array finds the same duplicates as a full one:

1. Each text window selects a content-defined anchor, giving about one per 64 positions. Identical
   windows select the same anchor, so only suffixes at anchors are needed, and only those whose
   prefix (hashed as ``head``) occurs more than once.
2. Each task sorts its suffixes, truncated where their windows end, and emits front-coded runs
   bucketed by prefix. Identical suffixes are deduplicated map-side, so only one copy is shuffled.
3. Each bucket merges its runs with a loser tree, which also yields the longest common prefix (LCP)
   of adjacent suffixes. The LCPs and each suffix's left context identify the duplicate windows
   exactly.

For hot prefixes, every position is sorted instead and bucketed by its whole window, so a common
substring does not cause task skew.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    struct,
    when,
)

from billwright.cluster.partitioning import get_shuffle_partition_count
from billwright.llm.jobs.batches import (
    Columns,
    map_batches,
    map_groups,
    split_batches_by_size,
    iter_text_slices,
)
from billwright.llm.jobs.keys import hash_bucket, document_key, salted_join
from billwright.llm.jobs.steps import result_only, materialise_step
from billwright.llm.kernels.arrays import Ragged, hash_spans
from billwright.llm.kernels.sorted_runs import encode_front_coded, merge_sorted_runs
from billwright.llm.kernels.suffixes import (
    anchors,
    min_prefix_bytes,
    compute_repeat_extents,
)

_DOCUMENT_KEY_COLUMNS = ["doc", "version"]
_ANCHOR_SCHEMA = (
    "doc long, version long, head long, position int, before short, after short"
)
_SPAN_SCHEMA = "doc long, version long, start int, stop int"
# Each row holds either a sorted run or a confirmed duplicate span.
_RUN_SCHEMA = f"bucket long, run binary, {_SPAN_SCHEMA}"
_LOCATION_DTYPE = np.dtype([("doc", "<i8"), ("version", "<i8"), ("position", "<i4")])
_HOT_KEY_MARKER = -1

# (bucket, suffix bytes, reversed left context, packed location)
Suffix = tuple[int, bytes, bytes, bytes]


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 200,
    task_suffixes: int = 100_000,
    fan_in: int = 1024,
) -> DataFrame:
    """Remove every substring of at least ``window`` bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    Texts are processed as UTF-8 bytes, with nulls treated as empty. Matches may be in the same
    document or different ones, and may overlap. All occurrences are removed, including the first,
    and duplicate rows count as matches. Spans (``start``, ``stop``) are maximal and may split a
    multi-byte character. Ids may be null or non-unique.

    Each task sorts about ``task_suffixes`` suffixes and merges about ``fan_in`` runs at a time.
    """
    if not 2 <= window < 1 << 15 or fan_in < 2:
        raise ValueError("window must be from 2 to 32767 bytes, and fan_in at least 2")
    text = coalesce("text", lit("")).cast("binary")
    texts = documents.select(*document_key(), "doc_id", text.alias("text"))
    spans = _find_duplicate_spans(texts.drop("doc_id"), window, task_suffixes, fan_in)
    return (
        texts.join(spans.hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS, "left")
        .withColumn("cut", _remove_spans("text", "spans"))
        .select(
            "doc_id",
            length("text").cast("long").alias("n_bytes"),
            "cut.spans",
            "cut.kept",
        )
    )


@result_only
def _find_duplicate_spans(
    texts: DataFrame, window: int, task_suffixes: int, fan_in: int
) -> DataFrame:
    """Return the duplicate spans of each document that has any. Spans may overlap."""
    all_anchors = materialise_step(
        map_batches(texts, partial(_locate_anchors, window=window), _ANCHOR_SCHEMA)
    )
    size = col("size")
    prefix_counts = materialise_step(
        all_anchors.groupBy("head").agg(count("*").alias("size")).filter(size > 1)
    )
    is_hot_key = size > task_suffixes
    estimated_suffixes = prefix_counts.agg(
        F.sum(when(is_hot_key, size * window / 3).otherwise(size))
    ).first()[0]
    num_buckets = max(
        get_shuffle_partition_count(texts.sparkSession),
        int(estimated_suffixes or 0) // task_suffixes + 1,
    )
    bucket = (
        when(is_hot_key, _HOT_KEY_MARKER)
        .otherwise(hash_bucket("head", num_buckets))
        .alias("bucket")
    )
    candidates = materialise_step(
        salted_join(
            all_anchors,
            prefix_counts,
            "head",
            struct(*_DOCUMENT_KEY_COLUMNS, "position"),
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            collect_set(struct(bucket, "position", "before", "after")).alias("anchors")
        )
    )
    sort_fn = partial(
        _build_sorted_runs, window=window, buckets=num_buckets, at_once=task_suffixes
    )
    level = materialise_step(
        map_batches(
            texts.join(candidates.hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS),
            sort_fn,
            _RUN_SCHEMA,
        )
    )

    is_run = col("bucket").isNotNull()
    merge_levels = [level]
    runs_per_bucket = (
        level.filter(is_run).groupBy("bucket").count().agg(F.max("count")).first()[0]
        or 0
    )
    while (runs_per_bucket := -(-runs_per_bucket // fan_in)) > 1:
        grouped_runs = level.filter(is_run).select(
            "bucket", "run", hash_bucket("run", runs_per_bucket).alias("lot")
        )
        level = materialise_step(
            map_groups(grouped_runs, ["bucket", "lot"], _compact_runs, _RUN_SCHEMA)
        )
        merge_levels.append(level)
    final_runs = level.filter(is_run).select("bucket", "run")
    spans = map_groups(
        final_runs, ["bucket"], partial(_merge_bucket, window=window), _SPAN_SCHEMA
    )
    for merge_level in merge_levels:
        spans = spans.union(merge_level.filter(~is_run).select(*spans.columns))
    return spans.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )


def _locate_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches):
        texts = Ragged.of_bytes(batch["text"])
        positions, before, after = anchors(texts, window)
        prefix_hashes = hash_spans(
            texts.values, positions, np.full(len(positions), min_prefix_bytes(window))
        )
        rows = np.searchsorted(texts.offsets, positions, "right") - 1
        keys = [batch[name].take(rows) for name in _DOCUMENT_KEY_COLUMNS]
        yield *keys, prefix_hashes.view(np.int64), positions - texts.offsets[
            rows
        ], before, after


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int, at_once: int
) -> Iterator[Columns]:
    for suffixes in _batch_suffixes(
        chain.from_iterable(map(_iter_anchor_suffixes, split_batches_by_size(batches))),
        at_once,
    ):
        distinct_suffixes, duplicates = _deduplicate_suffixes(suffixes)
        yield _build_run_rows([], duplicates)
        bucketed_suffixes = (
            (
                _expand_anchor_windows(suffix, window, buckets)
                if suffix[0] == _HOT_KEY_MARKER
                else [suffix]
            )
            for suffix in distinct_suffixes
        )
        for chunk in _batch_suffixes(chain.from_iterable(bucketed_suffixes), at_once):
            yield _build_run_rows(*_deduplicate_suffixes(sorted(chunk)))


def _batch_suffixes(
    suffixes: Iterator[Suffix], batch_size: int
) -> Iterator[list[Suffix]]:
    return iter(lambda: list(islice(suffixes, batch_size)), [])


def _iter_anchor_suffixes(batch: pa.RecordBatch) -> Iterator[Suffix]:
    """Yield the suffix at each of the batch's ``anchors``."""
    texts = batch["text"].to_pylist()
    rows = np.repeat(np.arange(len(batch)), batch["anchors"].value_lengths())
    buckets, positions, before, after = (
        field.to_numpy() for field in batch["anchors"].flatten().flatten()
    )
    keys = [batch[name].to_numpy()[rows] for name in _DOCUMENT_KEY_COLUMNS]
    locations = np.rec.fromarrays([*keys, positions], _LOCATION_DTYPE).view(
        f"V{_LOCATION_DTYPE.itemsize}", np.ndarray
    )
    columns = rows, buckets, positions - before, positions, positions + after, locations
    for row, bucket, start, position, stop, location in zip(
        *(column.tolist() for column in columns)
    ):
        yield bucket, texts[row][position:stop], texts[row][start:position][
            ::-1
        ], location


def _expand_anchor_windows(
    suffix: Suffix, window: int, buckets: int
) -> Iterator[Suffix]:
    """Yield each window around an anchor as a separate suffix."""
    _, suffix_bytes, left_context, location = suffix
    segment = left_context[::-1] + suffix_bytes
    start = int.from_bytes(location[-4:], "little") - len(left_context)
    for offset in range(len(segment) - window + 1):
        window_bytes = segment[offset : offset + window]
        position = (start + offset).to_bytes(4, "little")
        yield zlib.crc32(window_bytes) % buckets, window_bytes, b"", location[
            :-4
        ] + position


def _deduplicate_suffixes(
    suffixes: Iterable[Suffix],
) -> tuple[list[Suffix], list[Suffix]]:
    """Return each suffix's first occurrence, in input order, and all occurrences of duplicates."""
    groups: dict[tuple, list[Suffix]] = {}
    for suffix in suffixes:
        groups.setdefault(suffix[:3], []).append(suffix)
    duplicates = [
        suffix for group in groups.values() if len(group) > 1 for suffix in group
    ]
    return [group[0] for group in groups.values()], duplicates


def _build_run_rows(sorted_suffixes: list[Suffix], duplicates: list[Suffix]) -> Columns:
    """Build one run row per bucket, followed by a span row for each duplicate's full extent."""
    runs = {
        bucket: encode_front_coded(
            (suffix_bytes, location + left_context)
            for _, suffix_bytes, left_context, location in group
        )
        for bucket, group in groupby(sorted_suffixes, itemgetter(0))
    }
    extents = (
        np.array([len(suffix[field]) for suffix in duplicates], np.int32)
        for field in (2, 1)
    )
    spans = map(pa.array, _build_spans([suffix[3] for suffix in duplicates], *extents))
    return (
        [*runs, *[None] * len(duplicates)],
        [*runs.values(), *[None] * len(duplicates)],
        *(
            pa.concat_arrays([pa.nulls(len(runs), column.type), column])
            for column in spans
        ),
    )


def _build_spans(
    packed_locations: list[bytes], backward: np.ndarray, forward: np.ndarray
) -> list[np.ndarray]:
    locations = np.frombuffer(b"".join(packed_locations), _LOCATION_DTYPE)
    columns = (
        locations["doc"],
        locations["version"],
        locations["position"] - backward,
        locations["position"] + forward,
    )
    return [column[forward > 0] for column in columns]


def _merge_suffix_runs(runs: pa.RecordBatch) -> tuple[list[int], list[Suffix]]:
    """Merge a bucket's runs, returning the LCP array and the sorted suffixes."""
    bucket = runs["bucket"][0].as_py()
    location_size = _LOCATION_DTYPE.itemsize
    lcp_lengths, suffixes = [], []
    for entry in merge_sorted_runs(runs["run"].to_pylist()):
        lcp_lengths.append(entry.shared)
        suffixes.append(
            (
                bucket,
                entry.string,
                entry.payload[location_size:],
                entry.payload[:location_size],
            )
        )
    return lcp_lengths, suffixes


def _compact_runs(runs: pa.RecordBatch) -> Columns:
    return _build_run_rows(*_deduplicate_suffixes(_merge_suffix_runs(runs)[1]))


def _merge_bucket(runs: pa.RecordBatch, window: int) -> Columns:
    lcp_lengths, suffixes = _merge_suffix_runs(runs)
    _, suffix_bytes, left_contexts, locations = zip(*suffixes)
    lengths = np.array([len(suffix) for suffix in suffix_bytes])
    return _build_spans(
        locations,
        *compute_repeat_extents(np.array(lcp_lengths), lengths, left_contexts, window),
    )


def _remove_spans(text_col: str, spans_col: str) -> Column:
    """Merge overlapping or adjacent spans and return them with the bytes left after removal."""
    span_type = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    result_type = pa.struct([("spans", pa.list_(span_type)), ("kept", pa.binary())])

    def merge_and_remove(
        data: bytes, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[list, bytes]:
        merged_spans, kept_chunks, end = [], [], 0
        for start, stop in sorted(zip(starts.tolist(), stops.tolist())):
            if start > end or not merged_spans:
                kept_chunks.append(data[end:start])
                merged_spans.append((start, stop))
            end = max(end, stop)
            merged_spans[-1] = merged_spans[-1][0], end
        return merged_spans, b"".join([*kept_chunks, data[end:]])

    @arrow_udf("spans array<struct<start int, stop int>>, kept binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, *bounds in batches:
            starts, stops = map(Ragged.of_lists, bounds)
            for text_slice in iter_text_slices(texts):
                rows = enumerate(texts[text_slice].to_pylist(), text_slice.start)
                yield pa.array(
                    [
                        merge_and_remove(data, starts[row], stops[row])
                        for row, data in rows
                    ],
                    result_type,
                )

    return remove_spans_udf(text_col, col(spans_col)["start"], col(spans_col)["stop"])
