"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import array, lit, unhex

from billwright.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, read_sample_column

QUERY = queries.bpe_round_trip


def load(
    name: str = "byte_bpe_50k", **options
) -> tuple[bpe.Vocabulary, tiktoken.Encoding]:
    vocabulary = bpe.Vocabulary.load(
        queries.get_tokenizer_path(f"{name}.tiktoken"), **options
    )
    return vocabulary, tiktoken.Encoding(
        name,
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize(
    "name, options",
    [
        ("byte_bpe_50k", {}),
        ("byte_bpe_multi_50k", {}),
        ("byte_bpe_50k", {"pattern": r"(?s).{1,9}"}),
    ],
)
def test_token_ids_match_tiktoken(name, options):
    vocabulary, reference = load(name, **options)
    encoder = bpe.TwoTierEncoder(vocabulary.ranks, vocabulary.pattern)

    @settings(deadline=None, database=None)
    @given(st.lists(st.text("theaTs'ldé漢😀01.=- \n\t  \x1f", max_size=80), min_size=1))
    def assert_matches_reference(texts):
        actual = encoder(pa.array(texts)).to_lists().to_pylist()
        assert actual == [reference.encode_ordinary(text) for text in texts]

    assert_matches_reference()


def test_edge_case_rows_round_trip(spark):
    vocabulary, reference = load()
    for rows in (EDGE_CASE_ROWS, []):
        encoded_df = documents(spark, rows).withColumn(
            "ids", bpe.encode("text", vocabulary)
        )
        actual = encoded_df.select(
            "doc_id", "ids", bpe.decode("ids", vocabulary)
        ).collect()
        texts = [(doc_id, text or "") for doc_id, text in rows]
        expected = [
            (n, reference.encode_ordinary(text), text.encode()) for n, text in texts
        ]
        fused = encoded_df.select(
            "doc_id", bpe.encode_and_decode("text", vocabulary)
        ).collect()
        assert (
            sort_rows(actual)
            == sort_rows(expected)
            == sort_rows((n, *result) for n, result in fused)
        )


def test_invalid_input_has_defined_behaviour(spark):
    vocabulary, df = load()[0], spark.range(1)
    invalid_utf8_ids = bpe.encode(unhex(lit("61FF")).cast("string"), vocabulary)
    assert (
        df.select(bpe.decode(invalid_utf8_ids, vocabulary)).first()[0] == "a�".encode()
    )
    assert (
        df.select(bpe.decode(lit(None).cast("array<int>"), vocabulary)).first()[0]
        == b""
    )
    with pytest.raises(PythonException, match="IndexError"):
        df.select(bpe.decode(array(lit(60_000)), vocabulary)).collect()
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})


def test_sample_digests_match_tiktoken(sample_result):
    reference, expected = load()[1], []
    for doc_id, text in read_sample_column("documents", "text").items():
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()) for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert sort_rows(sample_result.collect()) == sort_rows(expected)
