"""Corpus pipeline: language filtering, line and MinHash deduplication, decontamination, BPE.

Each stage takes a session, the previous stage's output and the input table directory. All but the
last preserve their input columns, regardless of column names. Rows with the same id and text count
as one document and are kept or dropped together. Empty input produces empty output.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from billwright.cluster.session import build_session
from billwright.llm import bpe
from billwright.llm.decontamination import find_leaks, split_last_sentence
from billwright.llm.jobs.steps import result_only, run_once, materialise_step
from billwright.llm.language_id import identify_language, fit_language_profiles
from billwright.llm.line_dedup import dedup_lines
from billwright.llm.minhash import near_duplicates
from billwright.llm.queries import read_table, get_tokenizer_path

# Prose scores about 0.9 in its own language, even a few words score over 0.5, and text in an
# unknown script scores 0.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in the ``lang`` column.

    Documents are scored on their text alone. Those whose text is null, empty or has no letters are
    dropped. If no language profile can be fitted from ``lang``, only those are dropped.
    """
    profiles = fit_language_profiles(docs)
    if not profiles.ngrams:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        identify_language("text", profiles)["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, update ``n_chars`` and drop documents that become blank."""
    deduplicated = dedup_lines(_pack_columns(docs))
    is_modified = size("removed_lines") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("others.n_chars"))
    return _unpack_columns(
        deduplicated.filter(~is_modified | col("text").rlike(r"\S")),
        docs,
        n_chars=n_chars,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Documents with no words or a null id are kept.
    """
    matches = near_duplicates(docs, shingle_words=5, similarity=0.8)
    duplicate_ids = matches.filter(~col("kept")).select("doc_id").hint("shuffle_hash")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    benchmark_items = split_last_sentence(read_table(spark, sf_dir, "benchmark"))
    return _unpack_columns(
        find_leaks(_pack_columns(docs), benchmark_items).filter(size("leaks") == 0),
        docs,
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids (empty for null text) and whether they round-trip."""
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    original_bytes = coalesce("text", lit("")).cast("binary")
    return docs.select(
        "doc_id", "text", bpe.encode_and_decode("text", vocabulary).alias("coded")
    ).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        col("coded.ids").alias("token_ids"),
        (col("coded.decoded") == original_bytes).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, storing intermediate results as Parquet."""
    return _run_stages(read_table(spark, sf_dir, "documents"), sf_dir)


def resume(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``output`` and skip completed stages.

    Repeat the same call to resume an interrupted run. Use a new ``output`` if the input changes.
    """
    table_path = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        table_path = run_once(
            spark, partial(stage, spark, sf_dir=sf_dir), table_path, f"{output}/{name}"
        )
    return spark.read.parquet(table_path)


def main() -> None:
    """Prepare a corpus from the command line, or resume an interrupted run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="shared folder that gets a folder for each stage"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("billwright").setLevel(logging.INFO)
    resume(build_session(), args.tables, args.output)


@result_only
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = materialise_step(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting other columns in a struct so operators can't overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_columns(
    packed: DataFrame, original_df: DataFrame, **overrides: Column
) -> DataFrame:
    overrides["text"] = col("text")
    columns = (
        overrides.get(name, col("others")[name]).alias(name)
        for name in original_df.columns
    )
    return packed.select(*columns)


if __name__ == "__main__":
    main()
