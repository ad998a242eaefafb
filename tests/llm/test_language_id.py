"""Tests for language identification: out-of-place distance, edge cases and held-out accuracy."""

import zlib

import pytest

from billwright.llm import queries
from billwright.llm.language_id import identify_language, fit_language_profiles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_column,
)

QUERY = queries.document_languages
CYRILLIC_SYLLABLES = "да не по ра то ко ли".split()


def run_language_id(spark, texts, profiles, **options) -> list[tuple]:
    docs_df = documents(spark, enumerate(texts))
    predictions = docs_df.select(
        "doc_id", identify_language("text", profiles, **options)
    ).collect()
    return [tuple(result) for _, result in sorted(predictions)]


def test_out_of_place_distance_sums_rank_differences(spark):
    training_rows = [
        (1, "aaaa bbb", "x"),
        (2, "CC d", "x"),
        (3, "dddd ccc bb e", "y"),
        (4, "qqq", None),
    ]
    profiles = fit_language_profiles(documents(spark, training_rows), size=4, longest=1)
    assert run_language_id(
        spark, ["aaa bb c", "ccc dd", "bbb aa q", "q"], profiles
    ) == [
        ("x", 1.0),
        ("y", 1 - (1 + 1) / 8),
        ("x", 1 - (1 + 1 + 4) / 12),
        ("x", 0.0),
    ]
    assert run_language_id(spark, ["aaa qq"], profiles, top=1) == [("x", 1.0)]


def test_handles_edge_cases_and_does_not_truncate_long_text(spark):
    training_rows = [
        (1, generate_text(1, 500), "latin"),
        (None, generate_text(2, 500, CYRILLIC_SYLLABLES), "cyrillic"),
    ]
    profiles = fit_language_profiles(
        documents(spark, [*training_rows * 2, (3, None, "mute"), *EDGE_CASE_ROWS])
    )
    assert list(profiles.ngrams) == ["cyrillic", "latin"]
    mixed_text = (
        f"{generate_text(3, 3000)} {generate_text(4, 90_000, CYRILLIC_SYLLABLES)}"
    )
    predictions = run_language_id(
        spark,
        [None, "", " \n", "12 ½ 😀!", "漢", generate_text(5, 9), mixed_text],
        profiles,
    )
    assert predictions[:5] == [("und", 0.0)] * 4 + [("cyrillic", 0.0)]
    assert [language for language, _ in predictions[5:]] == ["latin", "cyrillic"]


def test_empty_training_set_predicts_undetermined(spark):
    profiles = fit_language_profiles(documents(spark, []))
    assert run_language_id(spark, ["words"], profiles) == [("und", 0.0)]
    assert run_language_id(spark, [], profiles) == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="lang has more than"):
        fit_language_profiles(documents(spark, [(n, "a", str(n)) for n in range(600)]))


def test_sample_held_out_accuracy(sample_result):
    labels = read_sample_column("documents", "lang")
    predictions = sample_result.collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
