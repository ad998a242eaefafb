"""Small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators also use for their own columns.
COLLIDING_COLUMNS = (
    "doc version line row key size id item group shard slot score count salt part tie label bytes"
    " tokens kept ids found leaks spans digest component_id"
).split()

SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo ra re ri ro sa se si so ta te".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "a",
    "12345 !!!",
    "It's  we'll   x 'tis 3.14,\r\n\r\n  end \x1c\x85 ",
    "naïve Ünï İß 漢字かな 😀😀 \x00 é.",
    "before <|endoftext|> after",
    "z" * 30_000,
    generate_text(99, 60_000),
]

# Edge-case texts, then a duplicate row, two texts sharing an id, and two rows with null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, generate_text(20, 60))] * 2,
    (21, generate_text(21, 60)),
    (21, generate_text(22, 60)),
    (None, generate_text(23, 60)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and optional ``lang``, plus colliding columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = (
        lit("other").alias(name) for name in [*COLLIDING_COLUMNS, "with.dot"]
    )
    return spark.createDataFrame(table).coalesce(2).select("*", *extra_columns)


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_column(table_name: str, column: str) -> dict:
    """Read a column of a sample table into a dict keyed by the table's id."""
    table = pq.read_table(os.path.join(get_sample_folder(), f"{table_name}.parquet"))
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
