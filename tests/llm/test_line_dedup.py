"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from billwright.llm import queries
from billwright.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_sample_column,
)

QUERY = queries.documents_without_repeated_lines


def is_within_one_edit(left: str, right: str) -> bool:
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def brute_force_dedup(rows, max_edits=1, min_chars=10) -> list[tuple]:
    seen, expected = defaultdict(set), []
    for doc_id, text in sorted(rows):
        lines, removed = (text or "").split("\n"), []
        for index, line in enumerate(raw_line.strip(" \t\r") for raw_line in lines):
            lengths = [
                len(line) + n for n in (-1, 0, 1) if len(line) + min(n, 0) >= min_chars
            ]
            fuzzy_matches = (
                is_within_one_edit(line, other)
                for length in lengths
                for other in seen[length]
            )
            if line and (line in seen[len(line)] or max_edits and any(fuzzy_matches)):
                removed.append(index)
            seen[len(line)].add(line)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        expected.append((doc_id, text and deduped_text, removed))
    return sort_rows(expected)


def cleaned(spark, rows, **options) -> list[tuple]:
    docs_df = documents(spark, rows)
    result_df = dedup_lines(docs_df, **options)
    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    return sort_rows(result_df.select("doc_id", "text", "removed_lines").collect())


def test_matches_one_edit_at_any_position_but_not_two(strained_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1][:200_000] + EDGE_CASE_TEXTS[-1][200_001:],
    ]
    for pos in range(38):
        for edit_index, (num_deleted, inserted) in enumerate(
            [(0, "😀"), (1, ""), (1, "é"), (2, ""), (1, "##")]
        ):
            line = generate_text(5 * pos + edit_index, 20)[: 36 + pos % 2]
            texts += [
                f"{line}\n\nmenu\r\n",
                f" {line[:pos]}{inserted}{line[pos + num_deleted :]}\t\nmenu\nmenus",
            ]
    texts += [f"a very common start of a line, and then {n * 7}" for n in range(700)]
    rows = list(enumerate(texts))
    assert cleaned(strained_spark, rows[::-1]) == brute_force_dedup(rows)


@pytest.mark.parametrize("max_edits", [0, 1])
def test_short_random_lines_match_brute_force(spark, max_edits):
    rng = random.Random(1)
    lines = ["".join(rng.choices("ab漢", k=rng.randrange(12))) for _ in range(600)]
    rows = [(n, "\n".join(lines[n : n + 3])) for n in range(0, 600, 3)]
    options = {"max_edits": max_edits, "min_chars": 1}
    assert cleaned(spark, rows, **options) == brute_force_dedup(rows, **options)


def test_duplicate_rows_get_same_result_and_null_ids_sort_last(spark):
    rows = [
        (None, "one\nfour"),
        (None, None),
        *[(5, "one\ntwo")] * 2,
        (7, "two"),
        (7, "3"),
    ]
    assert cleaned(spark, rows) == sort_rows(
        [(None, "four", [0]), (None, None, []), *[(5, "one\ntwo", [])] * 2]
        + [(7, "", [0]), (7, "3", [])]
    )
    assert cleaned(spark, []) == []


def test_heavily_duplicated_rows_are_compared_once(spark):
    rows = [(1, "the same line")] * 3000 + [(2, "the some line")] * 3000
    assert (
        cleaned(spark, rows)
        == [(1, "the same line", [])] * 3000 + [(2, "", [0])] * 3000
    )


def test_downstream_filter_does_not_recompute_split(spark, capsys):
    result_df = dedup_lines(documents(spark, [(1, "a\na")]), max_edits=0)
    result_df.filter("text != '' AND size(removed_lines) > 0").explain()
    assert capsys.readouterr().out.count("split(") == 1


def test_sample_matches_brute_force(sample_result):
    actual = sample_result.collect()
    assert sort_rows(row[:3] for row in actual) == brute_force_dedup(
        read_sample_column("documents", "text").items()
    )
    assert all(row.n_removed == len(row.removed_lines) for row in actual)
