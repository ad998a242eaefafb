"""Tests for duplicate substring removal against a brute-force sliding-window reference."""

import hashlib
import itertools
import random
import re
from collections import Counter
from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st

from billwright.llm import queries
from billwright.llm.kernels import sorted_runs
from billwright.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    read_sample_column,
)

QUERY = queries.repeated_passages


def brute_force_dedup(rows, window: int) -> list[tuple]:
    def hash_windows(data):
        return (
            hash(data[start : start + window])
            for start in range(len(data) - window + 1)
        )

    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window_hash for _, data in rows for window_hash in hash_windows(data)
    )
    expected = []
    for doc_id, data in rows:
        keep_mask = bytearray(b"\1" * len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                keep_mask[start : start + window] = bytes(window)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        expected.append(
            (doc_id, len(data), spans, bytes(itertools.compress(data, keep_mask)))
        )
    return sort_rows(expected)


def run_suffix_dedup(spark, rows, **options) -> list[tuple]:
    results = remove_duplicate_substrings(documents(spark, rows), **options).collect()
    return sort_rows(
        (doc_id, size, list(map(tuple, spans)), deduped)
        for doc_id, size, spans, deduped in results
    )


def test_matches_brute_force_near_window_size_and_on_edge_cases(spark):
    texts = [
        "ab" * 100,
        "ab" * 101,
        "é" * 150,
        generate_text(7, 300),
        replace_random_words(generate_text(7, 300), 1, 6),
    ]
    for size in [*range(195, 206), *range(210, 400, 7)]:
        passage = generate_text(size, 200)[:size]
        texts += [
            f"{generate_text(-size, 9)}<{passage}>",
            f"{passage}|{generate_text(size + 1000, 50)}",
        ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    assert run_suffix_dedup(spark, rows) == brute_force_dedup(rows, 200)
    assert run_suffix_dedup(spark, []) == []


def test_handles_skewed_prefixes_and_multilevel_merge(strained_spark):
    rng = random.Random(0)

    def generate_noise(length_limit):
        return "".join(rng.choices("abc", k=rng.randrange(length_limit)))

    shared_passage = "a passage that many documents have"
    texts = [
        generate_noise(150) + shared_passage[: rng.randrange(70)] + generate_noise(30)
        for _ in range(400)
    ]
    rows = list(enumerate(texts))
    actual = run_suffix_dedup(
        strained_spark, rows, window=14, task_suffixes=60, fan_in=4
    )
    assert actual == brute_force_dedup(rows, 14)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=8).map(str.encode)), min_size=1, max_size=9
    )
)
def test_merged_runs_are_sorted_with_correct_common_prefix_lengths(runs):
    encoded_runs = [
        sorted_runs.encode_front_coded((key, key[::-1]) for key in sorted(run))
        for run in runs
    ]
    expected = sorted(sum(runs, []))
    assert [
        (e.shared, e.string, e.payload)
        for e in sorted_runs.merge_sorted_runs(encoded_runs)
    ] == [
        (len(commonprefix([previous, current])), current, current[::-1])
        for previous, current in itertools.pairwise([b"", *expected])
    ]


def test_merge_skips_comparing_known_prefixes(monkeypatch):
    strings = [b"x" * 500 + b"%03d" % n for n in range(800)]
    encoded_runs = [
        sorted_runs.encode_front_coded((key, b"") for key in strings[run::8])
        for run in range(8)
    ]
    compared_lengths = []
    common_prefix = sorted_runs.common_prefix

    def common_prefix_spy(left, right, known_length):
        compared_lengths.append(len(left) - known_length)
        return common_prefix(left, right, known_length)

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    assert [
        entry.string for entry in sorted_runs.merge_sorted_runs(encoded_runs)
    ] == strings
    assert (
        sum(size > 3 for size in compared_lengths) == 7
        and sum(map(len, encoded_runs)) < 12_000
    )


def test_sample_digests_match_brute_force(sample_result):
    expected = brute_force_dedup(read_sample_column("documents", "text").items(), 200)
    assert sort_rows(sample_result.collect()) == sort_rows(
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in expected
    )
