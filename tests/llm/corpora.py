"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.operators.relational import create_local_dataframe

# Names that collide with the operators' temporary columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "end",
        "first",
        "digest",
        "range_index",
        "index",
        "key",
        "identity",
        "copy",
        "leader",
    ),
    *(
        "found",
        "document",
        "spans",
        "slots",
        "origin",
        "candidates",
        "value",
        "c",
        "node",
        "label",
    ),
    *(
        "count",
        "start",
        "variant",
        "weight",
        "items",
        "_salt",
        "Found_",
        "a.b",
        "with space",
    ),
    "positions",
)


def make_documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from (id, text) or (id, text, source) tuples."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = create_local_dataframe(
        spark, padded_rows, "doc_id bigint, text string, source string"
    )
    return df.repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (rng.choices("abcdefghé", k=rng.randint(3, 7)) for _ in range(n_words))
    return " ".join(map("".join, words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, non-ASCII and long text, and duplicate rows and ids."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n", "books"),
        (4, "Één woord 😀 日本語\x00x", "é"),
        (5, generate_text(1, 30_000), "books"),
        (6, generate_text(2, 60), "web"),
        (6, generate_text(2, 60), "web"),
        (7, generate_text(3, 50), None),
        (7, generate_text(4, 50), None),
        (None, generate_text(5, 40), "web"),
        (-(2**63), generate_text(6, 40), "web"),
        (2**63 - 1, generate_text(6, 40), "Z"),
    ]


def compute_component_ids(ids: list[int], edges: list[tuple[int, int]]) -> list[int]:
    """Return the smallest id in each node's connected component. Edges index into ``ids``."""
    parent = list(range(len(ids)))

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)), key=ids.__getitem__)
        parent[high] = low
    return [ids[find(node)] for node in range(len(ids))]


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
