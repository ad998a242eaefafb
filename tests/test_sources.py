"""Tests for warehouse tables, CSV files and scratch storage. Malformed records are synthetic."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from billwright import schemas
from billwright.cluster import scratch
from billwright.sources import csv_tables, inputs
from billwright.sources.warehouse import BUCKETS_SETTING, Dataset, Warehouse
from tests.awkward_tables import to_csv
from tests.support import assert_same_rows, bill, make_dataframe, values

NOTES_DATASET = Dataset("notes", {"id": "bigint", "text": "string"})
PARTITIONED_NOTES_DATASET = replace(NOTES_DATASET, partition_by="id DIV 10")


def notes(spark, texts):
    return make_dataframe(
        spark,
        [{"id": n, "text": text} for n, text in texts.items()],
        NOTES_DATASET.schema,
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_special_strings_round_trip(spark, warehouse, file_format):
    texts = [None, "", " a ", "a,b", '"', '""', "\\", '\\"', "#", "null", "基盤"]
    texts += ["a\nb", "a\r\nb", "a\rb", "a\0b", "\0", "\N{BOM}a"]
    table = warehouse[replace(NOTES_DATASET, format=file_format)]
    df = notes(spark, dict(enumerate(texts)))
    table.replace(df)
    assert_same_rows(table.read(), df)


@pytest.mark.parametrize(
    "dataset",
    [NOTES_DATASET, PARTITIONED_NOTES_DATASET, replace(NOTES_DATASET, format="csv")],
)
def test_replace_with_empty_dataframe_preserves_schema(spark, warehouse, dataset):
    table = warehouse[dataset]
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(notes(spark, {1: "old"}))
    table.replace(notes(spark, {}))
    assert_same_rows(table.read(), notes(spark, {}))


def test_failed_write_preserves_table_and_unrelated_files(spark, warehouse):
    table = warehouse[NOTES_DATASET]
    table.replace(notes(spark, {1: "kept"}))
    unrelated_file = Path(table.path, "readme.txt")
    unrelated_file.write_text("not the library's")
    failing_df = spark.range(100).withColumn(
        "text", assert_true(col("id") < 99).cast("string")
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    assert values(table.read()) == [(1, "kept")]

    (original_folder,) = table.folders()
    table.replace(notes(spark, {2: "new"}))
    assert values(table.read()) == [(2, "new")]
    assert original_folder in table.superseded() and not set(table.folders()) & set(
        table.superseded()
    )
    assert unrelated_file.exists() and Path(original_folder).exists()


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse[PARTITIONED_NOTES_DATASET]
    table.replace(notes(spark, {1: "a", 11: "b", 12: "c", 21: "d"}))
    unaffected_folder = table.folders()[0]
    table.upsert(notes(spark, {11: "B", 31: "E"}), ["id"])
    table.replace_partitions(notes(spark, {}), ["2"])
    assert dict(values(table.read())) == {1: "a", 11: "B", 12: "c", 31: "E"}
    assert unaffected_folder in table.folders()


def test_table_preserves_initial_bucket_count(spark, warehouse):
    bucketed_dataset = replace(NOTES_DATASET, bucket_by="id")
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "5")
    initial_df = notes(session, dict.fromkeys(range(99), "a"))
    Warehouse(session, warehouse.root)[bucketed_dataset].replace(initial_df)
    for text in "bcdef":
        warehouse[bucketed_dataset].upsert(notes(spark, {7: text}), ["id"])
    table = warehouse[bucketed_dataset]
    assert sorted(values(table.read())) == [
        (n, "f" if n == 7 else "a") for n in range(99)
    ]
    assert table.partitions() == list("01234") and table.version() == "notes-6"


def test_tagged_append_is_idempotent_even_after_compaction(spark, warehouse):
    table = warehouse[NOTES_DATASET]
    for tag in ("batch-0", "batch-0", "batch-1"):
        table.append(notes(spark, {1: tag}), tag)
    table.compact()
    table.append(notes(spark, {1: "again"}), "batch-1")
    assert sorted(values(table.read(), "text")) == ["batch-0", "batch-1"]
    assert len(table.folders()) == 1


def test_append_rejects_mismatched_layout(spark, warehouse):
    warehouse[NOTES_DATASET].replace(notes(spark, {1: "a"}))
    with pytest.raises(ValueError, match="another layout"):
        warehouse[replace(NOTES_DATASET, format="csv")].append(notes(spark, {2: "b"}))


def test_external_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b'text,extra,id\r\n"a, ""b""",x,7\r\n')
    assert values(csv_tables.read_csv(spark, str(tmp_path), NOTES_DATASET.schema)) == [
        (7, 'a, "b"')
    ]


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("text\na", "b.csv lacks required columns: id"),
        ("id,text\n1,a,b", "too_many_fields in .*b.csv"),
        ("id,text\none,a", "bad_id in .*b.csv"),
    ],
)
def test_read_csv_fails_if_any_file_is_malformed(spark, tmp_path, content, message):
    (tmp_path / "a.csv").write_text("id,text\n1,a")
    (tmp_path / "b.csv").write_text(content)
    with pytest.raises(Exception, match=message):
        csv_tables.read_csv(spark, str(tmp_path), NOTES_DATASET.schema).collect()


def test_read_input_rejects_missing_required_column(spark, tmp_path):
    make_dataframe(spark, [bill()]).drop("team").write.parquet(
        str(tmp_path / "billing_raw.parquet")
    )
    with pytest.raises(schemas.MissingColumnsError, match="team"):
        inputs.read_input(spark, str(tmp_path), "billing_raw")


def test_scratch_uses_configured_folder_and_is_deleted_on_scope_exit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    unscoped_df = scratch.materialise(session.range(3))
    with scratch.scratch_scope():
        scratch.materialise(session.range(5))
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1 and unscoped_df.count() == 3


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
