"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The folder contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``,
``label``). Tokenizer files are read from ``tokenizers``, which defaults to ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from billwright.cluster.scratch import create_scratch_folder
from billwright.llm import bpe
from billwright.llm.decontamination import find_leaks, split_last_sentence
from billwright.llm.embedding_dedup import near_duplicate_vectors
from billwright.llm.language_id import identify_language, fit_language_profiles
from billwright.llm.line_dedup import dedup_lines
from billwright.llm.minhash import near_duplicates
from billwright.llm.quality import quality_score, train_quality_model
from billwright.llm.sharding import plan_shards
from billwright.llm.suffix_dedup import remove_duplicate_substrings
from billwright.llm.token_files import read_tokens, write_tokens

# Brute-force DuckDB reference query for `near_duplicate_documents`.
NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the named Parquet table from the ``tables`` folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizers: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    deduplicated = dedup_lines(
        read_table(spark, tables, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("long"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language using profiles fitted on two thirds of the documents."""
    documents = read_table(spark, tables, "documents")
    is_held_out = _in_fold(1, of=3)
    prediction = identify_language(
        "text", fit_language_profiles(documents.filter(~is_held_out))
    )
    return documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", col("found.language").alias("lang_pred"), "found.score"
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have Jaccard similarity of at least 0.85."""
    return near_duplicates(
        read_table(spark, tables, "documents"), shingle_words=3, similarity=0.85
    )


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size."""
    return plan_shards(read_table(spark, tables, "documents"), shards=16).select(
        "doc_id",
        col("bytes").alias("size"),
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def stored_token_ids(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizers)
    write_tokens(
        read_table(spark, tables, "documents"), folder, tokenizer_path, end_id=2
    )
    return read_tokens(spark, folder, packed=True).select(
        "doc_id",
        "start",
        (octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality using a model trained on three quarters of the labels."""
    documents = read_table(spark, tables, "documents")
    is_held_out = _in_fold(2, of=4)
    labels = read_table(spark, tables, "labels").filter(~is_held_out)
    model = train_quality_model(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )
    return documents.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality_score("text", model).alias("score"),
    ).withColumn("predicted", (col("score") >= 0.7).cast("int"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarise the result per document."""
    return remove_duplicate_substrings(
        read_table(spark, tables, "documents"), window=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return a contamination flag and the matching benchmark items for each document."""
    items = split_last_sentence(read_table(spark, tables, "benchmark"))
    leaks = find_leaks(read_table(spark, tables, "documents"), items)
    return leaks.select("doc_id", (size("leaks") > 0).alias("contaminated"), "leaks")


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster embeddings that share a label and have cosine similarity of at least 0.93."""
    return near_duplicate_vectors(
        read_table(spark, tables, "embeddings"), 0.93, within="label"
    )


def bpe_round_trip(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizers)
    )
    round_trip = bpe.encode_and_decode("text", vocabulary).alias("coded")
    documents = read_table(spark, tables, "documents").select("doc_id", round_trip)
    return documents.select("doc_id", "coded.*").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
