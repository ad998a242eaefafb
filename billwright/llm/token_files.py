"""A tokenised corpus as binary files, with Elias-Fano encoded document boundaries.

A folder holds segments in ascending order of ``doc_id``, and a manifest:

- ``<segment>.ids``: the concatenated token ids of its documents, as little-endian unsigned integers
  of two bytes, or four if the vocabulary needs them;
- ``<segment>.bounds``: the start offset of each document, and the end offset of the last one;
- ``<segment>.docs``: each ``doc_id`` relative to the segment's first;
- ``manifest``: a Parquet table of the segments, with each one's global token offset as ``start``.

Each task attempt writes to unique file names, and files are only committed by the manifest, which
is written last. Failed or retried tasks therefore cannot corrupt the corpus.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from billwright.cluster.filesystem import Folder
from billwright.cluster.partitioning import (
    get_shuffle_partition_count,
    repartition_by_hash,
)
from billwright.cluster.scratch import scratch_scope
from billwright.llm.jobs.batches import (
    Columns,
    map_batches,
    broadcast_lazy_factory,
    split_batches_by_size,
    to_valid_utf8,
)
from billwright.llm.jobs.steps import materialise_step
from billwright.llm.kernels.arrays import Ragged
from billwright.llm.kernels.elias_fano import EliasFano
from billwright.llm.kernels.pieces import PieceCache

MANIFEST = "manifest"
_SEGMENT_SCHEMA = (
    "part int, start long, segment string, documents long, ids long, id_bytes int,"
    " first_doc_id long, last_doc_id long"
)
_ENCODE_BYTES, _READ_DOCUMENTS = 4 << 20, 512


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    segment_ids: int = 1 << 24,
) -> None:
    """Tokenise each text without truncation, append ``end_id`` and write the ids as a new corpus.

    ``tokenizer_file`` is a local file in the ``tokenizers`` format. Special tokens are not added,
    and any in the input are encoded as plain text. A null or empty text yields only the end id.
    Every row is written: duplicate ``doc_id`` values are ordered by text hash, and nulls come last.
    A task rolls over to a new segment once it has written ``segment_ids`` token ids.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if target.names(MANIFEST):
        raise FileExistsError(f"{folder} already holds a corpus")
    encoder = broadcast_lazy_factory(
        spark, _Encoder, Path(tokenizer_file).read_text("utf-8"), end_id
    )
    sort_keys = asc_nulls_last("doc_id"), "tie"
    sorted_docs = (
        documents.select(
            col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
        )
        .repartitionByRange(get_shuffle_partition_count(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            spark_partition_id().alias("part"),
            "doc_id",
            to_valid_utf8("text").alias("text"),
        )
    )
    write_partition = partial(
        _write_segments, uri=target.uri, encoder=encoder, segment_ids=segment_ids
    )
    with scratch_scope():
        segments = materialise_step(
            map_batches(sorted_docs, write_partition, _SEGMENT_SCHEMA)
        )
        # The global window sees only one row per partition, regardless of corpus size.
        partitions = segments.groupBy("part").agg(F.sum("ids").alias("ids"))
        partition_offset = F.sum("ids").over(Window.orderBy("part")) - col("ids")
        partitions = partitions.select("part", partition_offset.alias("base"))
        manifest = segments.join(partitions, "part").withColumn(
            "start", col("base") + col("start")
        )
        manifest.drop("part", "base").write.parquet(f"{folder}/{MANIFEST}")


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset and ``token_ids`` with the end id.

    The ids are an array, or if ``packed`` one binary value of little-endian 32-bit integers.
    """
    segments = repartition_by_hash(spark.read.parquet(f"{folder}/{MANIFEST}"), "start")
    read_partition = partial(
        _read_segments, uri=Folder(spark, folder).uri, packed=packed
    )
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        segments, read_partition, f"doc_id long, start long, token_ids {ids_type}"
    )


class _Encoder:
    """Encodes a batch of texts as token ids, appending the end id to each text."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            PieceCache(self._encode)
            if _uses_byte_level_split(self._tokenizer)
            else None
        )
        self.id_bytes = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        )

    def __call__(self, texts: pa.Array) -> Ragged:
        ids = self._cache(texts) if self._cache else self._encode(texts.to_pylist())
        terminated_ids = np.insert(
            ids.values.astype(f"<u{self.id_bytes}"), ids.offsets[1:], self._end_id
        )
        return Ragged.of_lengths(terminated_ids, ids.lengths() + 1)

    def _encode(self, texts: list[str]) -> Ragged:
        # Encode one text at a time: batch encoding spawns threads that oversubscribe the task's core.
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return Ragged.of_lengths(flat_ids, [len(text_ids) for text_ids in ids])


def _uses_byte_level_split(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits text using only the byte-level regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, mapping Hadoop's ``s3a`` to ``s3``."""
    return FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a:") else uri)


def _write_segments(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Callable[[], _Encoder],
    segment_ids: int,
) -> Iterator[Columns]:
    """Write one partition as segment files and yield a manifest row for each segment."""
    fs, folder = _resolve_filesystem(uri)
    fs.create_dir(folder)
    batches = split_batches_by_size(batches, min(_ENCODE_BYTES, segment_ids))
    start = 0
    for first_batch in batches:
        partition_id = first_batch["part"][0].as_py()
        name = f"{partition_id:06d}-{start:012d}-{uuid.uuid4().hex}"
        doc_ids, bounds = [], [np.zeros(1, np.int64)]
        with fs.open_output_stream(f"{folder}/{name}.ids") as stream:
            for batch in chain([first_batch], batches):
                token_ids = encoder()(batch["text"])
                stream.write(token_ids.values)
                doc_ids.append(batch["doc_id"].drop_null().to_numpy())
                bounds.append(bounds[-1][-1] + token_ids.offsets[1:])
                if bounds[-1][-1] >= segment_ids:
                    break
        doc_ids = np.concatenate(doc_ids)
        bounds = np.concatenate(bounds)
        for suffix, values in ("bounds", bounds), ("docs", doc_ids - doc_ids[:1]):
            with fs.open_output_stream(f"{folder}/{name}.{suffix}") as stream:
                stream.write(EliasFano.of(values.view(np.uint64)).to_bytes())
        doc_id_range = doc_ids[[0, -1]].tolist() if len(doc_ids) else [None, None]
        row = (
            partition_id,
            start,
            name,
            len(bounds) - 1,
            int(bounds[-1]),
            encoder().id_bytes,
            *doc_id_range,
        )
        yield [[value] for value in row]
        start += int(bounds[-1])


def _read_segments(
    batches: Iterator[pa.RecordBatch], uri: str, packed: bool
) -> Iterator[Columns]:
    fs, folder = _resolve_filesystem(uri)
    for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
        path, id_bytes = f"{folder}/{segment['segment']}", segment["id_bytes"]
        bounds, docs = (
            _read_index(fs, f"{path}.{suffix}") for suffix in ("bounds", "docs")
        )
        with fs.open_input_file(f"{path}.ids") as stream:
            for first_row in range(0, segment["documents"], _READ_DOCUMENTS):
                rows = np.arange(
                    first_row, min(first_row + _READ_DOCUMENTS, segment["documents"])
                )
                offsets = bounds.select(np.append(rows, rows[-1] + 1)).view(np.int64)
                data = stream.read_at(
                    id_bytes * (offsets[-1] - offsets[0]), id_bytes * offsets[0]
                )
                values = np.frombuffer(data, f"<u{id_bytes}", offsets[-1] - offsets[0])
                token_ids = Ragged(values.astype("<i4"), offsets - offsets[0])
                doc_ids = docs.select(rows[rows < docs.count]).view(np.int64)
                doc_ids = (doc_ids + (segment["first_doc_id"] or 0)).tolist()
                yield (
                    doc_ids + [None] * (len(rows) - len(doc_ids)),
                    segment["start"] + offsets[:-1],
                    token_ids.to_binary() if packed else token_ids.to_lists(),
                )


def _read_index(fs: FileSystem, path: str) -> EliasFano:
    with fs.open_input_stream(path) as stream:
        return EliasFano.from_bytes(stream.read())
