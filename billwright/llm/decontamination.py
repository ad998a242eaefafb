"""Detect benchmark contamination in training documents.

Benchmark items are stored in a BM25 index over word trigrams. Each document passage is run as a
query, and block-max WAND retrieves all items that score above a threshold. Each candidate is then
verified by measuring the verbatim overlap of its question and answer with the document.
Matching ignores case, punctuation and whitespace.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from billwright.llm.jobs.batches import (
    apply_text_udf,
    broadcast_lazy_factory,
    to_valid_utf8,
)
from billwright.llm.jobs.keys import hash_bucket, document_key
from billwright.llm.jobs.steps import materialise_step
from billwright.llm.kernels.arrays import Ragged, distinct, find, find_runs
from billwright.llm.kernels.text import (
    STRIP_SYMBOLS_TABLE,
    hash_word_ngrams,
    hash_word_ngrams_by_row,
    hash_words,
)
from billwright.llm.kernels.wand import Bm25Index

TERM_WORDS = 3
# Passages are sliding windows of twice this stride, so any span of this many words is fully
# contained in some passage. Longer items are indexed in chunks of this size.
STRIDE_WORDS = 64

_LEAK_METRICS = "score", "question_overlap", "answer_overlap"
_LEAK_ARROW_TYPE = pa.struct(
    [("item_id", pa.int64()), *((name, pa.float64()) for name in _LEAK_METRICS)]
)
_LEAKS_SCHEMA = f"array<struct<item_id long, {', '.join(f'{name} double' for name in _LEAK_METRICS)}>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a benchmark item as leaked.

    An item is a candidate if a passage scores at least ``min_score`` times the item's self-score.
    A word counts as overlapping if it is in an n-gram of ``run_words`` words shared with the
    document. The item is flagged if the overlap covers at least the fraction ``min_overlap`` of
    its combined question and answer, or at least ``telling_words`` words.
    """

    min_score: float = 0.15
    run_words: int = 5
    min_overlap: float = 0.5
    telling_words: int = 13


def split_last_sentence(benchmark_df: DataFrame) -> DataFrame:
    """Split ``text`` into a question and an answer, using the last sentence as the answer."""
    pattern = r"(?s)^(.*[.?!])\s+(\S.*)$"
    question, answer = (regexp_extract("text", pattern, group) for group in (1, 2))
    question = when(answer == "", col("text")).otherwise(question)
    return benchmark_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    documents_df: DataFrame,
    items_df: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with the items (``item_id``, ``question``, ``answer``) it contains.

    The ``leaks`` column lists matches by id, with their best ``score``, ``question_overlap`` and
    ``answer_overlap``. An overlap is null if that part has no words. Each row is evaluated
    independently on its full text, and null or empty text has no matches. Items are deduplicated.
    An item shorter than ``rule.run_words`` must match in full, and one shorter than ``TERM_WORDS``
    never matches.

    Items totalling up to ``index_bytes`` are broadcast as one index, so documents are not shuffled.
    Larger item sets are split into index shards, each requiring its own pass over the documents.
    """
    items_df = items_df.select(
        col("item_id").cast("long"),
        to_valid_utf8("question").alias("question"),
        to_valid_utf8("answer").alias("answer"),
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length("question") + octet_length("answer") + 8)
    ).first()[0]
    if (num_shards := -(-(total_bytes or 0) // index_bytes)) <= 1:
        return documents_df.withColumn("leaks", _build_leaks_column(items_df, rule))

    def search_shard(shard: int) -> DataFrame:
        shard_df = items_df.filter(
            hash_bucket(struct(*items_df.columns), num_shards) == shard
        )
        searched_df = documents_df.select(
            *document_key(), _build_leaks_column(shard_df, rule).alias("leaks")
        )
        return materialise_step(
            searched_df.select("doc", "version", explode("leaks").alias("leak"))
        )

    leaks_df = reduce(DataFrame.union, map(search_shard, range(num_shards)))
    leaks_df = leaks_df.groupBy("doc", "version").agg(
        sort_array(collect_set("leak")).alias("leaks")
    )
    keyed_df = documents_df.drop("leaks").select(
        *document_key(), struct("*").alias("row")
    )
    return keyed_df.join(leaks_df, ["doc", "version"], "left").select(
        "row.*", coalesce("leaks", array()).alias("leaks")
    )


def _build_leaks_column(items_df: DataFrame, rule: LeakRule) -> Column:
    searcher = broadcast_lazy_factory(
        items_df.sparkSession, _Searcher, items_df.toArrow(), asdict(rule)
    )
    return apply_text_udf(
        partial(_search_batch, searcher=searcher), _LEAKS_SCHEMA, "text"
    )


def _search_batch(texts: pa.Array, searcher: Callable[[], "_Searcher"]) -> pa.Array:
    return pa.array(searcher().leaks(texts), pa.list_(_LEAK_ARROW_TYPE))


def _hash_normalised_words(texts: pa.Array) -> Ragged:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return hash_words(normalised, STRIP_SYMBOLS_TABLE)


class _Searcher:
    """BM25 index over benchmark items, with candidate retrieval and verification."""

    def __init__(self, items: pa.Table, rule: dict) -> None:
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        self._rule = LeakRule(**rule)
        self._ids = items["item_id"].to_pylist()
        self._questions = _hash_normalised_words(items["question"].combine_chunks())
        self._answers = _hash_normalised_words(items["answer"].combine_chunks())
        entries = [
            (item_idx, chunk)
            for item_idx in range(len(items))
            for chunk in self._stretches(item_idx)
        ]
        self._owners = [item_idx for item_idx, _ in entries]
        words = np.concatenate(
            [np.zeros(0, np.uint64), *(chunk for _, chunk in entries)]
        )
        words = Ragged.of_lengths(words, [len(chunk) for _, chunk in entries])
        self._index = Bm25Index(hash_word_ngrams_by_row(words, TERM_WORDS))

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words = _hash_normalised_words(texts)
        scores_by_row = defaultdict(dict)
        for row, terms in self._passages(words):
            for entry, score in self._index.search(terms, self._rule.min_score).items():
                scores = scores_by_row[row]
                item_idx = self._owners[entry]
                scores[item_idx] = max(scores.get(item_idx, 0.0), min(score, 1.0))
        leaks_by_row = [[] for _ in range(len(texts))]
        for row, scores in scores_by_row.items():
            leaks_by_row[row] = list(self._verified(scores, words[row]))
        return leaks_by_row

    def _whole(self, item_idx: int) -> np.ndarray:
        return np.concatenate([self._questions[item_idx], self._answers[item_idx]])

    def _stretches(self, item_idx: int) -> Iterator[np.ndarray]:
        """Yield an item's index chunks, overlapped so boundary-spanning matches are not missed."""
        words = self._whole(item_idx)
        overlap = min(self._rule.telling_words, STRIDE_WORDS // 2) - 1
        for start in range(0, max(len(words) - overlap, 1), STRIDE_WORDS - overlap):
            yield words[start : start + STRIDE_WORDS]

    def _passages(self, words: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row index and term ids of each passage that has a WAND pivot.

        This vectorises the first WAND step across all passages. A passage has no pivot if its
        terms' maximum weights sum to less than the threshold.
        """
        terms = hash_word_ngrams_by_row(words, TERM_WORDS)
        vocab_size = max(len(self._index.terms), 1)
        positions, term_ids = self._index.lookup(terms.values)
        rows = np.searchsorted(terms.offsets, positions, "right") - 1
        passage_offsets = np.cumsum([0, *(terms.lengths() // STRIDE_WORDS + 1)])
        strides = (positions - terms.offsets[rows]) // STRIDE_WORDS
        passage_ids = passage_offsets[rows] + [strides, np.maximum(strides - 1, 0)]
        occurrences = distinct((passage_ids * vocab_size + term_ids).ravel())
        passage_ids, term_ids = np.divmod(occurrences, vocab_size)
        starts, counts = find_runs(passage_ids)
        has_pivot = (
            np.add.reduceat(self._index.maxima[term_ids], starts)
            >= self._rule.min_score
        )
        for start, count in zip(starts[has_pivot], counts[has_pivot]):
            row = int(np.searchsorted(passage_offsets, passage_ids[start], "right")) - 1
            yield row, term_ids[start : start + count]

    def _verified(
        self, scores: dict[int, float], document_words: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (id, score, question overlap, answer overlap) for each confirmed leak."""
        rule = self._rule
        # Cache the document's n-gram hashes: a copy of a full benchmark retrieves every item.
        get_document_ngrams = cache(
            lambda n: distinct(hash_word_ngrams(document_words, n))
        )
        for item_idx, score in sorted(scores.items()):
            item_words = self._whole(item_idx)
            ngram_size = min(rule.run_words, len(item_words))
            is_shared = (
                find(
                    get_document_ngrams(ngram_size),
                    hash_word_ngrams(item_words, ngram_size),
                )
                >= 0
            )
            is_covered = np.convolve(is_shared, np.ones(ngram_size)) > 0
            if (
                is_covered.mean() >= rule.min_overlap
                or is_covered.sum() >= rule.telling_words
            ):
                parts = np.split(is_covered, [len(self._questions[item_idx])])
                overlaps = (part.mean() if len(part) else None for part in parts)
                yield self._ids[item_idx], score, *overlaps
