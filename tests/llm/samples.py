"""Helpers for building small test corpora. All text is generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = tuple("ka lo mi ren tus pe dor vi an shu bel ño zé go".split())

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "count",
        "uses",
        "digest",
        "source",
        "start",
        "end",
        "spans",
        "node",
        "root",
        "line",
        "key",
    ),
    *(
        "score",
        "toxic",
        "length",
        "offset",
        "words",
        "item_id",
        "class_id",
        "chosen",
        "_piece",
    ),
)


def random_words(
    seed: object, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(
    seed: object, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    return " ".join(random_words(seed, num_words, syllables))


def replace_words(text: str, *positions: int, seed: object = 0) -> str:
    """Replace the words at the given positions with random words."""
    words = text.split(" ")
    for position in positions:
        words[position] = "x" + random_words((seed, position), 1)[0]
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_edge_case_rows(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add a duplicate and a null-ID copy of each row, plus columns that collide with internal names."""
    null_id_df = df.withColumn(id_col, lit(None).cast("long"))
    extra_columns = {name: lit(None).cast("string") for name in CLASHING_COLUMNS}
    return df.union(null_id_df).union(df).withColumns(extra_columns).coalesce(3)


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by doc_id, asserting that there is one row per document."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
