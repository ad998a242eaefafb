"""Tests that token files round-trip the IDs the tokenizers library produces for each full text."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from billwright.llm import queries
from billwright.llm.token_files import read_tokens, write_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_sample_column,
)

QUERY = queries.stored_token_ids
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def encode_with_reference_tokenizer(
    tokenizer_name: str, texts, end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    "name, end_id, width",
    [(BYTE_LEVEL_TOKENIZER, 2, 2), ("word_bpe_49k.json", 70_000, 4)],
)
def test_edge_case_rows_round_trip_in_order_across_segments(
    spark, tmp_path, name, end_id, width
):
    boundary_rows = [(-(2**63), "lowest"), (2**63 - 1, "highest")]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        *((n * n, generate_text(n, n % 40)) for n in range(1500, 10, -1)),
    ]
    corpus_dir = tmp_path / "a corpus"
    write_tokens(
        documents(spark, rows),
        str(corpus_dir),
        queries.get_tokenizer_path(name),
        end_id,
        4000,
    )
    actual = read_tokens(spark, str(corpus_dir)).orderBy("start").collect()

    expected = encode_with_reference_tokenizer(name, [text for _, text in rows], end_id)
    assert sort_rows((row.doc_id, row.token_ids) for row in actual) == sort_rows(
        (doc_id, ids) for (doc_id, _), ids in zip(rows, expected)
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*non_null_doc_ids, None, None]
    end_offsets = np.cumsum([len(row.token_ids) for row in actual])
    assert [row.start for row in actual] == [0, *end_offsets[:-1]]

    segments = sorted(corpus_dir.glob("*.ids"))
    stored_ids = np.concatenate(
        [np.fromfile(segment, f"<u{width}") for segment in segments]
    )
    assert len(segments) > 8 and stored_ids.tolist() == [
        n for row in actual for n in row.token_ids
    ]


def test_orphan_files_are_ignored_and_manifest_prevents_overwrite(spark, tmp_path):
    # Simulate a partial segment left behind by a lost task.
    (tmp_path / "000000-000000000000-lost.ids").write_bytes(b"half")
    tokenizer_path = queries.get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    write_tokens(documents(spark, []), str(tmp_path), tokenizer_path, 2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, [(1, "again")]), str(tmp_path), tokenizer_path, 2)


def test_sample_checksums_match_reference_tokenizer(sample_result):
    texts = dict(sorted(read_sample_column("documents", "text").items()))
    expected = []
    start = 0
    for doc_id, ids in zip(
        texts, encode_with_reference_tokenizer(BYTE_LEVEL_TOKENIZER, texts.values(), 2)
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    actual = sample_result.collect()
    assert sort_rows(actual) == sort_rows(expected)
