"""Corpus-wide deduplication of lines that match exactly or are within edit distance 1.

Two lines are one edit apart if deleting at most one character from each, at the same position,
leaves the same text. Each line emits the hashes of these deletion variants, lines are matched on
the hash, the edit is verified, and the first occurrence is kept. Because a variant includes the
position, all lines that share one are near-duplicates, and each is compared only with the earliest.

A line has about twice as many variants as characters. To avoid generating them for most lines,
candidates are pruned by deleting wider spans first: each half, then blocks within it. Lines that
share a variant also share every enclosing one, so refining only shared variants loses no matches.
Everything runs in Spark SQL.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    least,
    levenshtein,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    xxhash64,
)

from billwright.llm.jobs.keys import digest, document_key, salted_join
from billwright.llm.jobs.steps import result_only, materialise_step

_TRIM_CHARS = " \t\r"


def dedup_lines(
    documents: DataFrame, max_edits: int = 1, min_chars: int = 10
) -> DataFrame:
    """Remove duplicate lines and record their zero-based line numbers in ``removed_lines``.

    Lines are ordered by ``doc_id``, nulls last, and then by position. Comparison ignores leading
    and trailing spaces, tabs and carriage returns. A line is removed if it equals an earlier input
    line, or if both have at least ``min_chars`` characters and are within ``max_edits`` (0 or 1)
    insertions, deletions or substitutions. Blank lines are kept.

    All rows and other columns are preserved, and null text stays null. Rows with the same ID and
    text are treated as one document. Different texts with the same ID are ordered by their hash.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    first_occurrences_df = _find_first_occurrences(
        documents, max_edits, min_chars
    ).hint("shuffle_hash")
    keyed_df = documents.select(*document_key(), struct("*").alias("row"))
    lines = col("lines")
    line_numbers = col("numbers")
    blank_line_numbers = F.filter(line_numbers, lambda i: _trim_line(lines[i]) == "")
    deduped_text = array_join(transform("kept", lambda i: lines[i]), "\n")
    # Emit the lines from a generator so Catalyst can't inline the split into a later filter, which
    # would re-split the text once per line.
    split_lines = explode(array(split("row.text", "\n")))
    return (
        keyed_df.join(first_occurrences_df, ["doc", "version"], "left")
        .withColumn("lines", split_lines)
        .withColumn("numbers", transform(lines, lambda _, i: i))
        .withColumn(
            "kept",
            sort_array(concat(blank_line_numbers, coalesce("earliest", array()))),
        )
        .select(
            *(
                (deduped_text if name == "text" else col("row")[name]).alias(name)
                for name in documents.drop("removed_lines").columns
            ),
            coalesce(array_except(line_numbers, "kept"), array()).alias(
                "removed_lines"
            ),
        )
    )


@result_only
def _find_first_occurrences(
    documents: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return, per document, the numbers of the lines with no earlier exact or near-duplicate."""
    line_length = col("chars")
    half_spans = [
        _deletion_span(length, start, stop)
        for length in (line_length, line_length + 1)
        for start, stop in ((lit(0), length / 2), (length / 2, length))
    ]
    # Duplicates are aggregated map-side and never joined back, so frequent lines don't cause skew.
    distinct_lines_df = materialise_step(
        documents.select(*document_key(), posexplode(split("text", "\n")))
        .select(
            struct("doc", "version", "pos").alias("place"),
            _trim_line("col").alias("line"),
        )
        .filter(col("line") != "")
        .withColumn("chars", F.length("line"))
        .withColumn("keys", array(*map(_hash_deletion_variant, half_spans)))
        .select(
            digest("line").alias("digest"),
            struct("place", "chars", "keys").alias("seen"),
        )
        .groupBy("digest")
        .agg(F.min("seen").alias("first"))
        .select("first.*")
    )
    locations_df = distinct_lines_df.select("place")
    if max_edits:
        variants_df = distinct_lines_df.filter(line_length >= min_chars).select(
            "place", inline(arrays_zip("keys", array(*half_spans))).alias("key", "gap")
        )
        near_duplicates_df = _find_near_duplicate_lines(
            documents, _shared(variants_df)
        ).hint("shuffle_hash")
        locations_df = locations_df.join(near_duplicates_df, "place", "left_anti")
    return locations_df.groupBy("place.doc", "place.version").agg(
        collect_list("place.pos").alias("earliest")
    )


def _find_near_duplicate_lines(documents: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return the locations of lines one edit from an earlier line, given candidate edit spans."""
    locations_df = spans_df.groupBy("place.doc", "place.version").agg(
        collect_set("place").alias("places")
    )
    candidates_df = materialise_step(
        documents.select(*document_key(), "text")
        .join(locations_df.hint("shuffle_hash"), ["doc", "version"])
        .distinct()
        .withColumn("lines", split("text", "\n"))
        .select("lines", explode("places").alias("place"))
        .select("place", _trim_line(col("lines")[col("place.pos")]).alias("line"))
    )
    span = col("gap")
    for width in ceil(sqrt(span["length"] / 2)).cast("int"), lit(1):
        starts = explode(sequence(span["start"], span["stop"] - 1, width))
        start = col("start")
        subspan = _deletion_span(
            span["length"], start, least(start + width, span["stop"])
        )
        lines_df = (
            spans_df.join(candidates_df, "place")
            .withColumn("start", starts)
            .withColumn("gap", subspan)
        )
        spans_df = _shared(
            materialise_step(
                lines_df.select(
                    "place", "gap", _hash_deletion_variant(span).alias("key")
                )
            )
        )

    # Lines sharing a variant now differ in one position, so the alphabet size bounds each group.
    pairs_df = (
        spans_df.withColumn("earliest", F.min("place").over(Window.partitionBy("key")))
        .filter(col("place") != col("earliest"))
        .dropDuplicates(["place", "earliest"])
        .join(candidates_df, "place")
        .join(candidates_df.toDF("earliest", "other"), "earliest")
    )
    left = _split_at_span("line", span)
    right = _split_at_span("other", span)
    is_match = (
        (left[0] == right[0])
        & (left[2] == right[2])
        & (levenshtein(left[1], right[1]) <= 1)
    )
    return pairs_df.filter(is_match).select("place")


def _shared(variants_df: DataFrame) -> DataFrame:
    """Return the variants whose ``key`` is shared by more than one line."""
    shared_keys_df = (
        variants_df.groupBy("key").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return materialise_step(
        salted_join(variants_df, materialise_step(shared_keys_df), "key", "place").drop(
            "size"
        )
    )


def _trim_line(line: Column | str) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _deletion_span(length: Column, start: Column, stop: Column) -> Column:
    """Build a struct describing the span to delete from a line of ``length`` characters.

    For a line that is one character shorter, one fewer character is deleted.
    """
    fields = {"length": length, "start": start, "stop": stop}
    return struct(*(value.cast("int").alias(name) for name, value in fields.items()))


def _split_at_span(line_col: str, gap: Column) -> tuple[Column, Column, Column]:
    """Split a line into the substrings before, inside and after the deletion span ``gap``."""
    start = gap["start"]
    suffix_len = gap["length"] - gap["stop"]
    deleted = substring(line_col, start + 1, F.length(line_col) - start - suffix_len)
    return F.left(line_col, start), deleted, F.right(line_col, suffix_len)


def _hash_deletion_variant(gap: Column) -> Column:
    prefix, _, suffix = _split_at_span("line", gap)
    return xxhash64(gap, prefix, suffix)
