"""Tests for sharding: byte, token and row balance, co-located duplicates and contiguous slots."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import length

from billwright.llm import queries
from billwright.llm.sharding import assign_bins, plan_shards, write_shards
from billwright.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_sample_column,
)
from tests.support import measure_shuffle_reads

QUERY = queries.balanced_shards


def assert_contiguous_slots(plan) -> None:
    for _, slots in plan.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def imbalance(totals) -> float:
    return (totals.max() - totals.min()) / totals.mean()


def test_assign_bins_pairs_complementary_loads():
    loads = np.array([[1, 9, 1], [1, 1, 9], [1, 8, 2], [1, 2, 8]], float)
    assert assign_bins(loads, 2).tolist() == [0, 1, 1, 0]


@pytest.mark.parametrize("task_items", [1 << 16, 1])
def test_balances_bytes_tokens_and_rows_with_and_without_bundling(spark, task_items):
    texts = [
        generate_text(n % 2500, 5 + n % 50).replace(" ", " _"[n % 2])
        for n in range(3000)
    ]
    plan = plan_shards(
        documents(spark, enumerate(texts)), 4, task_items=task_items
    ).toPandas()
    assert sorted(plan.doc_id) == list(range(3000))
    assert_contiguous_slots(plan)
    assert plan.groupby([texts[n] for n in plan.doc_id]).shard.nunique().max() == 1
    assert plan.tokens.tolist() == [len(texts[n].split()) for n in plan.doc_id]
    shards = plan.groupby("shard")
    assert (
        max(map(imbalance, (shards.bytes.sum(), shards.tokens.sum(), shards.size())))
        < 0.05
    )


def test_oversized_group_is_split_across_shards(strained_spark):
    rows = [(n, generate_text(n if n % 3 else 0, 30)) for n in range(3000)]
    plan = plan_shards(documents(strained_spark, rows), 16, length("text")).toPandas()
    assert len(plan) == 3000 and imbalance(plan.groupby("shard").bytes.sum()) < 0.03
    assert_contiguous_slots(plan)


def test_edge_case_rows_are_planned_and_written(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    plan = plan_shards(docs_df, 3)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert sort_rows(
        plan.select("doc_id", "bytes", "text_crc32").collect()
    ) == sort_rows(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert_contiguous_slots(plan.toPandas())

    write_shards(docs_df, plan, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sort_rows(written_df.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS
    )
    plan_columns = "doc_id", "shard", "slot"
    assert sort_rows(written_df.select(*plan_columns).collect()) == sort_rows(
        plan.select(*plan_columns).collect()
    )


def test_write_spreads_heavily_duplicated_row_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "50")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    rows = [(n, generate_text(n, 40)) if n % 3 else (None, None) for n in range(6000)]
    docs_df = documents(session, rows)
    output_dir = str(tmp_path / "shards")
    plan = plan_shards(docs_df, 4, length("text"))
    assert (
        max(
            measure_shuffle_reads(
                session, lambda: write_shards(docs_df, plan, output_dir)
            )
        )
        < 1000
    )

    written_df = session.read.parquet(output_dir)
    assert sort_rows(written_df.select("doc_id", "text").collect()) == sort_rows(rows)
    assert_contiguous_slots(written_df.select("shard", "slot").toPandas())


def test_empty_input_produces_empty_plan(spark):
    assert plan_shards(documents(spark, []), 3).collect() == []


def test_sample_is_balanced_across_sixteen_shards(sample_result):
    plan = sample_result.toPandas()
    sizes = {
        n: len(text.encode()) + 1
        for n, text in read_sample_column("documents", "text").items()
    }
    assert dict(zip(plan.doc_id, plan["size"], strict=True)) == sizes and len(
        plan
    ) == len(sizes)
    assert set(plan.shard) == set(range(16)) and set(plan.law) == {"bytes"}
    assert imbalance(plan.groupby("shard")["size"].sum()) < 0.01
    assert_contiguous_slots(plan)
