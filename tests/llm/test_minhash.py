"""Tests for near-duplicate detection against brute-force Jaccard similarity of shingle sets."""

import itertools

import duckdb
import numpy as np
import pytest

from billwright.llm import queries
from billwright.llm.minhash import compute_match_threshold, near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    get_sample_folder,
    find_connected_components,
)
from tests.support import assert_same_rows

QUERY = queries.near_duplicate_documents


def brute_force_dedup(rows, width: int, percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (left, right)
        for left, right in itertools.combinations(shingles, 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and 100 * overlap
        >= percent * (len(shingles[left]) + len(shingles[right]) - overlap)
    ]
    roots = find_connected_components(shingles, edges)
    return sort_rows((n, len(shingles[n]), roots[n], roots[n] == n) for n, _ in rows)


def make_near_duplicate_texts() -> list[str | None]:
    """Build near-threshold groups, a long chain, templates, duplicates and an at-threshold pair."""
    base = generate_text(1, 120)
    chain = [generate_text(2, 100)]
    for step in range(40):
        chain.append(replace_random_words(chain[-1], step, 1))
    numbers = [str(n) for n in range(24)]
    return [
        *EDGE_CASE_TEXTS,
        replace_random_words(EDGE_CASE_TEXTS[-1], 0, 500),
        *(replace_random_words(base, n, 1 + n % 5) for n in range(150)),
        *chain[::2],
        *chain[1::2],
        *(
            f"{generate_text(3, 80)} {generate_text(100 + n, 2 + n % 25)}"
            for n in range(100)
        ),
        *[generate_text(4, 30), generate_text(4, 30).upper().replace(" ", "\n\t")] * 20,
        *["two words", "Two  words", "words two", "É", "é"],
        *(" ".join(numbers[:count]) for count in (19, 22)),
        *(generate_text(500 + n, 40) for n in range(50)),
    ]


@pytest.mark.parametrize(
    "width, percent, block_size", [(3, 85, 8192), (5, 80, 1 << 19)]
)
def test_components_match_brute_force(spark, width, percent, block_size):
    rows = list(enumerate(make_near_duplicate_texts()))
    result_df = near_duplicates(
        documents(spark, rows), width, percent / 100, block_size=block_size
    )
    assert sort_rows(result_df.collect()) == brute_force_dedup(rows, width, percent)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(None, "a b"), (None, None), (3, "a b"), (3, "a b"), (4, "a b"), (4, "c")]
    assert sort_rows(near_duplicates(documents(spark, rows)).collect()) == sort_rows(
        [(None, 1, None, True), (None, 0, None, True), *[(3, 1, 3, True)] * 2]
        + [(4, 1, 3, False), (4, 1, 4, True)]
    )
    assert near_duplicates(documents(spark, [])).collect() == []


def test_match_threshold_bounds_false_negative_rate():
    collisions = np.random.default_rng(0).binomial(64, 0.8, 200_000)
    min_matches = compute_match_threshold(64, 0.8, 0.01)
    assert (
        np.mean(collisions < min_matches) <= 0.01 < np.mean(collisions <= min_matches)
    )
    assert compute_match_threshold(64, 1.0, 1e-6) == 64


def test_sample_matches_reference_sql(sample_result):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{get_sample_folder()}/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL).to_arrow_table()
    assert_same_rows(sample_result, expected)
