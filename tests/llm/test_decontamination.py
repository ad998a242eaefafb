"""Tests that decontamination detects injected benchmark items without flagging clean documents."""

import re

from billwright.llm import queries
from billwright.llm.decontamination import find_leaks, split_last_sentence
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_column,
)

QUERY = queries.benchmark_leaks
ITEMS = [
    (n, generate_text(1000 + n, 25), generate_text(2000 + n, 8)) for n in range(40)
]
LONG_ITEM = (50, generate_text(50, 20), generate_text(51, 400))
EDGE_CASE_ITEMS = [
    (60, None, None),
    (61, "", "a"),
    (None, generate_text(62, 20), None),
    (63, "one two", "three"),
]


def items(spark, rows):
    return spark.createDataFrame(
        rows, "item_id long, question string, answer string"
    ).coalesce(1)


def leaks(spark, texts, item_rows, **options) -> list[list[tuple]]:
    result_df = find_leaks(
        documents(spark, enumerate(texts)), items(spark, item_rows), **options
    )
    rows = sorted(result_df.select("doc_id", "leaks").collect())
    return [
        [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in doc_leaks
        ]
        for _, doc_leaks in rows
    ]


def within_prose(passage: str, before: int = 100) -> str:
    return f"{generate_text(1, before)} {passage} {generate_text(2, 100)}"


def test_detects_leak_at_any_position(spark):
    leak = " ".join(ITEMS[3][1:])
    texts = [leak, *(within_prose(leak, offset) for offset in [*range(1, 140), 50_000])]
    assert leaks(spark, texts, ITEMS) == [[(3, 1.0, 1.0)]] * len(texts)


def test_leak_detection_criteria(spark):
    _, question, answer = ITEMS[7]
    words = question.split()
    fragmented = " x ".join(" ".join(words[start : start + 4]) for start in range(22))
    cases = {
        f"{question}? {answer}".upper().replace(" ", ",\n“"): [(7, 1.0, 1.0)],
        question: [(7, 1.0, 0.0)],
        f"{question} {generate_text(3, 300)} {answer}": [(7, 1.0, 1.0)],
        f"{ITEMS[9][1]} {question}": [(7, 1.0, 0.0), (9, 1.0, 0.0)],
        " ".join(words[:15]): [(7, 0.6, 0.0)],
        " ".join(words[:13]): [(7, 0.52, 0.0)],
        " ".join(words[:12]): [],
        " ".join(LONG_ITEM[2].split()[38:51]): [(50, 0.0, 13 / 400)],
        answer: [],
        " ".join(reversed(words)): [],
        fragmented: [],
        " ".join(LONG_ITEM[1:]): [(50, 1.0, 1.0)],
        LONG_ITEM[1]: [(50, 1.0, 0.0)],
        generate_text(62, 20): [(None, 1.0, None)],
        "One, two, three!": [(63, 1.0, 1.0)],
    }
    texts = [
        *map(within_prose, cases),
        replace_random_words(f"{question} {answer}", 1, 2),
    ]
    *actual, reworded_leaks = leaks(
        spark, texts, [*ITEMS, ITEMS[7], LONG_ITEM, *EDGE_CASE_ITEMS]
    )
    assert actual == list(cases.values())
    assert [leak[0] for leak in reworded_leaks] == [7]


def test_edge_case_texts_and_empty_tables_have_no_leaks(spark):
    texts = [text for _, text in EDGE_CASE_ROWS]
    assert (
        leaks(spark, texts, ITEMS + EDGE_CASE_ITEMS)
        == leaks(spark, texts, [])
        == [[]] * len(texts)
    )
    assert leaks(spark, [], ITEMS) == []


def test_large_benchmark_is_split_across_indexes(spark):
    texts = [
        None,
        generate_text(0, 50),
        " ".join(f"{question} {answer}" for _, question, answer in ITEMS),
    ]
    expected = [[], [], [(n, 1.0, 1.0) for n in range(40)]]
    assert leaks(spark, texts, ITEMS * 2, index_bytes=3000) == expected


def test_full_benchmark_copy_matches_every_item(spark):
    item_rows = [
        (n, generate_text(n, 3 + n % 20), generate_text(5000 + n, n % 5))
        for n in range(1500)
    ]
    (actual,) = leaks(
        spark, ["\n".join(" ".join(item[1:]) for item in item_rows)], item_rows
    )
    assert actual == [(n, 1.0, 1.0 if answer else None) for n, _, answer in item_rows]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    rows = [(None, ITEMS[0][1]), (None, "clean"), (1, "clean"), *[(1, ITEMS[0][1])] * 2]
    actual = find_leaks(documents(spark, rows), items(spark, ITEMS)).collect()
    assert [(row.doc_id, bool(row.leaks)) for row in actual] == [
        (n, t != "clean") for n, t in rows
    ]


def test_splits_last_sentence_as_answer(spark):
    texts = ["It is.\nIs it? Yes, it is.", "Just one.", None]
    benchmark_df = spark.createDataFrame(
        list(enumerate(texts)), "item_id long, text string"
    )
    assert [row[1:] for row in split_last_sentence(benchmark_df).collect()] == [
        ("It is.\nIs it?", "Yes, it is."),
        ("Just one.", ""),
        (None, None),
    ]


def test_sample_matches_brute_force(sample_result):
    def extract_five_grams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[start:] for start in range(5))))

    benchmark = {
        n: extract_five_grams(text)
        for n, text in read_sample_column("benchmark", "text").items()
    }
    expected = {}
    for doc_id, text in read_sample_column("documents", "text").items():
        doc_ngrams = extract_five_grams(text)
        expected[doc_id] = [
            n
            for n, ngrams in benchmark.items()
            if 2 * len(ngrams & doc_ngrams) >= len(ngrams)
        ]
    actual = sample_result.collect()
    assert {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in actual
    } == expected
    assert any(expected.values()) and all(
        row.contaminated == bool(row.leaks) for row in actual
    )
