"""Byte-level byte-pair encoding (BPE) and decoding using the ranks in a ``.tiktoken`` file.

Text is split into pre-tokens by a regex. Pre-tokens already in the vocabulary are looked up with a
minimal perfect hash. For the rest, the bytes form a linked list and a heap is used to merge the
lowest-ranked adjacent pair until no merges remain. Encoding and decoding are column functions and
require no shuffle.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from billwright.llm.jobs.batches import apply_text_udf, broadcast_lazy_factory
from billwright.llm.kernels.arrays import Ragged
from billwright.llm.kernels.perfect_hash import PerfectHash
from billwright.llm.kernels.pieces import SPLIT_PATTERN, PieceCache

_ENCODE_BYTES, _DECODE_ROWS = 2 << 20, 256


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token IDs, and the pre-tokenisation regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must rank every single byte")

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local file with a base64 token and its rank on each line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token IDs. Null or empty text produces an empty array.

    Special tokens are not recognised. Invalid UTF-8 bytes are encoded as the replacement character.
    """
    get_encoder = broadcast_lazy_factory(
        SparkSession.active(), TwoTierEncoder, vocabulary.ranks, vocabulary.pattern
    )
    return apply_text_udf(
        lambda texts: get_encoder()(texts).to_lists(), "array<int>", text, _ENCODE_BYTES
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to bytes. Null decodes to empty bytes; an unknown ID raises an error."""
    get_token_lookup = broadcast_lazy_factory(
        SparkSession.active(), _build_token_lookup, vocabulary.ranks
    )

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_ROWS):
                yield _concat_tokens(
                    get_token_lookup(),
                    Ragged.of_lists(batch[start : start + _DECODE_ROWS]),
                )

    return decode_batches(ids)


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of the text's token ``ids`` and the bytes ``decoded`` from them.

    Equivalent to :func:`encode` followed by :func:`decode`, in one Python worker instead of two.
    """
    spark = SparkSession.active()
    get_encoder = broadcast_lazy_factory(
        spark, TwoTierEncoder, vocabulary.ranks, vocabulary.pattern
    )
    get_token_lookup = broadcast_lazy_factory(
        spark, _build_token_lookup, vocabulary.ranks
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = get_encoder()(texts)
        fields = ids.to_lists(), _concat_tokens(get_token_lookup(), ids)
        return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    return apply_text_udf(
        round_trip, "ids array<int>, decoded binary", text, _ENCODE_BYTES
    )


class TwoTierEncoder:
    """Encodes batches of text as token IDs by direct lookup, falling back to BPE merges."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._whole = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._ids = np.array([*ranks.values(), -1])
        self._cache = PieceCache(self._encode) if pattern == SPLIT_PATTERN else None

    def __call__(self, texts: pa.Array) -> Ragged:
        return self._cache(texts) if self._cache else self._encode(texts.to_pylist())

    def _encode(self, texts: list[str]) -> Ragged:
        matches = [self._split(text) for text in texts]
        pretokens = [pretoken.encode() for pretoken in chain.from_iterable(matches)]
        lookup_ids = self._ids[
            self._whole.find(pa.array(pretokens, pa.binary()))
        ].tolist()
        ids = [
            (token_id,) if token_id >= 0 else merge_bytes(pretoken, self._ranks)
            for pretoken, token_id in zip(pretokens, lookup_ids)
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        offsets = np.cumsum([0, *map(len, ids)])
        return Ragged(flat_ids, offsets[np.cumsum([0, *map(len, matches)])])


def merge_bytes(pretoken: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges in rank order, leftmost first, and return the token IDs. O(n log n)."""
    get_rank, size = ranks.get, len(pretoken)
    # Nodes are indexed by start offset. A node merged into its left neighbour points to -1.
    next_start = [*range(1, size + 1), -1]
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pretoken[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        right_start = next_start[start]
        if next_start[right_start] != end:
            continue
        next_start[start], next_start[right_start], prev_start[end] = end, -1, start
        if start and (rank := get_rank(pretoken[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(pretoken[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return ids


def _build_token_lookup(ranks: dict[bytes, int]) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.large_binary(),
    )


def _concat_tokens(token_lookup: pa.Array, ids: Ragged) -> pa.Array:
    tokens = token_lookup.take(ids.values)
    if tokens.null_count:
        raise IndexError("An id is not in the vocabulary")
    token_bytes = Ragged.of_bytes(tokens)
    return Ragged(token_bytes.values, token_bytes.offsets[ids.offsets]).to_binary()
