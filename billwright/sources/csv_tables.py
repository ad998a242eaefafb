"""Read and write typed tables as CSV with headers, preserving strings and nulls on a round trip."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from billwright.cluster.scratch import materialise
from billwright.schemas import MissingColumnsError, Schema, to_ddl, columns_of_type

# Spark's defaults trim whitespace and escape quotes with a backslash, which other tools misread.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Tags are free text and may contain line breaks, so each file is read back by a single task.
# Capping the records per file preserves read parallelism.
WRITE_OPTIONS = _DIALECT | {"lineSep": "\n", "maxRecordsPerFile": "500000"}

# In files written here, an empty field is null and "" is an empty string. Spark only distinguishes
# them if nullValue is set to something else, so use a Unicode noncharacter.
READ_BACK_OPTIONS = WRITE_OPTIONS | {
    "mode": "FAILFAST",
    "multiLine": "true",
    "nullValue": "￿",
}

# Identifies the file split read by one task. Using it as the join key avoids skew from large files.
SPLIT_KEY = ["file", "split"]

# Matches a comma and the next field. \G anchors each match to the end of the previous one, so
# matching stops at the first field with malformed quoting. Possessive quantifiers avoid backtracking.
_NEXT_FIELD_PATTERN = r'\G,("[^"]*+(?:""[^"]*+)*+"|[^",]*+)(?=,|\z)'


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder. Use a warehouse table to overwrite one."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    multiline: bool = False,
    null_tokens: Sequence[str] = (),
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files, such as a stage written by another tool, using each file's own header.

    Columns are resolved by name and cast to their declared types. Undeclared columns are dropped,
    and short rows are padded with nulls. Missing columns, rows with too many fields and values that
    fail to cast raise errors. ``multiline`` allows line breaks in quoted fields, but limits
    parallelism to one task per file. ``null_tokens`` are read as null, and ``patterns`` maps
    non-string types to a regular expression that their values must also match.
    """
    files = materialise(extract_file_headers(read_lines(spark, path)))
    missing_columns = array_except(
        lit(list(schema)), coalesce("header", array())
    ).alias("absent")
    if (
        invalid_file := files.select("file", missing_columns)
        .filter(size("absent") > 0)
        .first()
    ):
        column_names = ", ".join(invalid_file.absent)
        raise MissingColumnsError(
            f"{invalid_file.file} lacks required columns: {column_names}"
        )

    layout = struct(
        find_column_positions("header", schema).alias("at"),
        size("header").alias("width"),
    )
    files = files.select("file", layout.alias("layout"))
    max_width = files.agg(F.max("layout.width")).first()[0] or 0
    raw_schema = columns_of_type(
        "string", *(f"field_{index}" for index in range(max_width + 1))
    )
    reader = spark.read.options(**_DIALECT, multiLine=multiline)
    lines = reader.csv(path, to_ddl(raw_schema)).select(*_split(), *raw_schema)
    raw_df = _extract_declared_fields(lines, files, list(raw_schema), len(schema))
    if null_tokens:
        # Unlike isin, this doesn't generate code for every token of every column.
        tokens, column_names = (
            lit(list(null_tokens)),
            raw_df.drop("file", "surplus").columns,
        )
        raw_df = raw_df.withColumns(
            {
                name: when(~array_contains(tokens, col(name)), col(name))
                for name in column_names
            }
        )
    return _cast_to_schema(raw_df, schema, patterns or {})


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty ``line`` and its :data:`SPLIT_KEY` from files with LF or CRLF endings.

    ``number`` increases monotonically within a split.
    """
    raw_line = col("value")
    line = when(
        raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1)
    ).otherwise(raw_line)
    lines = spark.read.text(path, lineSep="\n").select(*_split(), line.alias("line"))
    return lines.filter(col("line") != "").withColumn(
        "number", monotonically_increasing_id()
    )


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each non-empty file's first line as ``header_line`` and its fields as ``header``."""
    first_splits = lines.filter("split = 0").groupBy("file")
    header_lines = first_splits.agg(min_by("line", "number").alias("header_line"))
    return header_lines.withColumn("header", split_fields(col("header_line")))


def join_file_columns(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Join the per-file columns in ``files`` onto each line."""
    splits = materialise(lines.select(*SPLIT_KEY).distinct().join(files, "file"))
    return lines.join(splits, SPLIT_KEY)


def find_column_positions(header: str, columns: Sequence[str] | Schema) -> Column:
    """Return the zero-based index of each column's first occurrence in the header."""
    return transform(
        lit(list(columns)), lambda name: array_position(header, name).cast("int") - 1
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    prefixed_line = concat(lit(","), line)
    is_well_formed = regexp_replace(prefixed_line, _NEXT_FIELD_PATTERN, "") == ""
    fields = regexp_extract_all(prefixed_line, lit(_NEXT_FIELD_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(fields, _unquote)
    )


def build_stored_ddl(columns: Sequence[str], schema: Schema) -> str:
    """Build a DDL string in stored column order, defaulting undeclared columns to string."""
    return to_ddl({name: schema.get(name, "string") for name in columns})


def _extract_declared_fields(
    lines: DataFrame, files: DataFrame, fields: list[str], num_columns: int
) -> DataFrame:
    """Select ``file``, the first extra field as ``surplus`` and ``text_<n>`` per declared column."""
    layouts = files.select("layout.*").distinct().take(2)
    if len(layouts) > 1:
        lines = join_file_columns(lines, files).withColumn("fields", array(*fields))
        extra_field = get("fields", "layout.width")
        raw_values = [
            get("fields", col("layout.at")[index]) for index in range(num_columns)
        ]
    else:
        positions, width = layouts[0] if layouts else ([0] * num_columns, 0)
        extra_field, raw_values = col(fields[width]), [
            col(fields[position]) for position in positions
        ]
    aliased_columns = (
        raw_value.alias(f"text_{index}") for index, raw_value in enumerate(raw_values)
    )
    return lines.select("file", extra_field.alias("surplus"), *aliased_columns)


def _cast_to_schema(
    raw_df: DataFrame, schema: Schema, patterns: Mapping[str, str]
) -> DataFrame:
    """Cast raw string fields to their declared types. Evaluating a malformed row raises an error."""
    casts = {}
    output_columns = []
    error_checks = [when(isnotnull("surplus"), "too_many_fields")]
    for index, (name, data_type) in enumerate(schema.items()):
        value = raw_value = col(f"text_{index}")
        if data_type != "string":
            casts[f"value_{index}"], value = raw_value.try_cast(data_type), col(
                f"value_{index}"
            )
            is_invalid = value.isNull()
            if data_type in patterns:
                is_invalid |= ~raw_value.rlike(patterns[data_type])
            error_checks.append(when(raw_value.isNotNull() & is_invalid, f"bad_{name}"))
        output_columns.append(value.alias(name))
    # Use separate projections so each value is cast once and no generated method grows too large
    # for the JVM to compile.
    checked_df = raw_df.withColumns(casts).withColumn(
        "problem", coalesce(*error_checks)
    )
    error = raise_error(concat_ws(" in ", "problem", "file"))
    row = when(isnull("problem"), struct(*output_columns)).otherwise(error)
    # Avoid a filter: with this many columns, Spark's constraint propagation would never finish.
    return checked_df.select(inline(array(row)))


def _split() -> list[Column]:
    metadata_columns = "_metadata.file_path", "_metadata.file_block_start"
    return [
        col(column).alias(name) for column, name in zip(metadata_columns, SPLIT_KEY)
    ]


def _unquote(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
