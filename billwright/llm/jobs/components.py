"""Connected components by repeated local contraction."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from billwright.llm.jobs.batches import Columns, map_groups
from billwright.llm.jobs.keys import hash_bucket, salted_join
from billwright.llm.jobs.steps import materialise_step
from billwright.llm.kernels.arrays import component_labels, mix64


def connected_components(links: DataFrame, edges_per_task: int = 1 << 19) -> DataFrame:
    """Label each node of the edge list (``id``, ``root``) with its ``component``'s minimum id.

    Edges are hash-partitioned into tasks of about ``edges_per_task``, which also distributes the
    edges of high-degree nodes. Each task contracts its subgraph to randomly chosen roots. The
    remaining edges between roots form a smaller graph, which is contracted recursively until it
    fits in one task.
    """
    roots_df, roots_are_min_ids = _find_component_roots(
        materialise_step(links.select("id", "root").distinct()), edges_per_task, seed=1
    )
    if roots_are_min_ids:
        return roots_df.withColumnRenamed("root", "component")
    components_df = roots_df.groupBy("root").agg(
        F.min("id").alias("component"), count("*").alias("size")
    )
    return materialise_step(
        salted_join(roots_df, materialise_step(components_df), "root", "id").select(
            "id", "component"
        )
    )


def _find_component_roots(
    links: DataFrame, edges_per_task: int, seed: int
) -> tuple[DataFrame, bool]:
    """Return each id's component root, and whether roots are guaranteed to be the minimum ids."""
    num_tasks = max(-(-links.count() // edges_per_task), 1)
    partitioned_df = links.withColumn(
        "task", hash_bucket(struct("id", "root", lit(seed)), num_tasks)
    )
    contract = partial(_contract_edges, seed=seed if num_tasks > 1 else None)
    local_roots_df = materialise_step(
        map_groups(partitioned_df, ["task"], contract, "id long, root long")
    )
    if num_tasks == 1:
        return local_roots_df, True
    # Each id has at most one root per task. Use the smallest as its parent and link the rest to it.
    parents_df = materialise_step(
        local_roots_df.groupBy("id").agg(F.min("root").alias("chosen"))
    )
    root_edges_df = local_roots_df.join(parents_df, "id").filter(
        col("root") != col("chosen")
    )
    root_edges_df = materialise_step(
        root_edges_df.select(col("chosen").alias("id"), "root").distinct()
    )
    parent_roots_df = _find_component_roots(root_edges_df, edges_per_task, seed + 1)[
        0
    ].withColumnRenamed("id", "chosen")
    child_counts_df = parents_df.groupBy("chosen").agg(count("*").alias("size"))
    resolved_df = salted_join(
        parents_df,
        materialise_step(parent_roots_df.join(child_counts_df, "chosen")),
        "chosen",
        "id",
        "left",
    )
    return (
        materialise_step(
            resolved_df.select("id", coalesce("root", "chosen").alias("root"))
        ),
        False,
    )


def _contract_edges(links: pa.RecordBatch, seed: int | None) -> Columns:
    """Map each id to its local root, chosen pseudorandomly by ``seed`` or else the minimum id."""
    endpoints = np.concatenate([links["id"].to_numpy(), links["root"].to_numpy()])
    priorities = (
        endpoints if seed is None else mix64(mix64(endpoints.view(np.uint64)) + seed)
    )
    _, first_indices, nodes = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    ids = endpoints[first_indices]
    return ids, ids[component_labels(len(ids), *np.split(nodes, 2))]
