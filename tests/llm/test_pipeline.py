"""Tests that each corpus pipeline stage removes only the content it targets."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from billwright.llm.jobs.steps import materialise_step
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    read_sample_column,
    get_sample_folder,
)

QUERY = corpus_pipeline.run


def run_stages_separately(spark, rows) -> list[list]:
    docs_df = documents(spark, rows).withColumns(
        {
            "n_chars": length("text").cast("long"),
            "removed_lines": lit(0),
            "others": lit(0),
        }
    )
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise_step(stage(spark, docs_df, get_sample_folder()))
        results.append(docs_df.collect())
    return results


def test_each_stage_drops_expected_documents(spark):
    benchmark_item = read_sample_column("benchmark", "text")[0]
    clean_rows = [(n, generate_text(n, 150)) for n in range(10)]
    clean_rows += [
        (10, generate_text(10, 40_000)),
        (None, generate_text(11, 50)),
        clean_rows[5],
    ]
    rows = [
        *clean_rows,
        (12, f"{generate_text(12, 50)}\nAll rights reserved."),
        (13, f"All rights reserved!\n{generate_text(13, 50)}"),
        *[(20, None), (21, ""), (22, "123 456"), (30, clean_rows[0][1])],
        (40, replace_random_words(clean_rows[1][1], 0, 2)),
        (50, f"{generate_text(50, 100)} {benchmark_item} {generate_text(51, 100)}"),
    ]
    rows = [
        *((*row, "made-up") for row in rows),
        (23, "漢字 かな", None),
        (14, generate_text(14, 9), None),
    ]
    results = run_stages_separately(spark, rows)

    remaining_ids = [[row[0] for row in stage_rows] for stage_rows in (rows, *results)]
    dropped_ids = [
        set(before) - set(after)
        for before, after in zip(remaining_ids, remaining_ids[1:])
    ]
    assert dropped_ids == [{20, 21, 22, 23}, {30}, {40}, {50}, set()]
    assert sort_rows((row.doc_id, row.text) for row in results[3]) == sort_rows(
        [
            *clean_rows,
            rows[len(clean_rows)][:2],
            (13, generate_text(13, 50)),
            (14, generate_text(14, 9)),
        ]
    )
    assert all(row.n_chars == len(row.text) for row in results[3])
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0 for row in results[4]
    )


def test_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    calls, output_dir = [], str(tmp_path / "prepared")

    def keep_even_ids(spark, docs, sf_dir):
        calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def keep_small_ids(spark, docs, sf_dir):
        calls.append("small")
        # Simulate a failure during the write on the first attempt.
        return docs.filter(
            "doc_id < 5" if len(calls) > 2 else "raise_error('stopped') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even_ids), ("small", keep_small_ids)]
    )
    documents(spark, enumerate("abcdefgh")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.resume(spark, str(tmp_path), output_dir)
    for _ in range(2):
        actual = corpus_pipeline.resume(spark, str(tmp_path), output_dir).collect()
        assert sorted(row.doc_id for row in actual) == [0, 2, 4]
    assert calls == ["even", "small", "small"]
    with pytest.raises(FileExistsError, match="was made from"):
        corpus_pipeline.resume(spark, get_sample_folder(), output_dir)


def test_language_filter_keeps_prose_in_unlabelled_corpus(spark):
    docs_df = documents(
        spark, enumerate([generate_text(0, 50), "漢字 かな", None, "", "123 !"])
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs_df, get_sample_folder()
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


def test_empty_input_produces_empty_output(spark):
    assert run_stages_separately(spark, []) == [[]] * 5


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_later_stages_keep_null_and_blank_texts(spark, stage):
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, " \n"), (None, None)]
    assert len(
        stage(spark, documents(spark, rows), get_sample_folder()).collect()
    ) == len(rows)


def test_sample_drops_duplicates_and_leaks_but_keeps_most_documents(sample_result):
    texts = read_sample_column("documents", "text")
    items = read_sample_column("benchmark", "text").values()
    actual = sample_result.select("doc_id", "lossless").collect()
    retained_texts = [texts[doc_id] for doc_id, _ in actual]
    assert len(set(retained_texts)) == len(retained_texts) > 0.8 * len(texts) and all(
        row.lossless for row in actual
    )
    contaminated_texts = [
        next((text for text in texts.values() if item in text), None) for item in items
    ]
    assert any(contaminated_texts) and not set(contaminated_texts) & set(retained_texts)
