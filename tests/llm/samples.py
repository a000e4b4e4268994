"""Synthetic texts and helpers for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.tables import SCHEMAS
from tillwise.operators.frames import create_literal_table

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ra se ti vo wu".split()
# Output and intermediate column names used by the operators, plus two names that need quoting.
CLASHING_NAMES = """id record row size copies target stretch line draw Score predicted spans proposals ids n_tokens
    n_words kept stratum cutoffs place rows version fingerprint tile pattern day match level a.b `c`""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words interspersed with stop words."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        pseudo_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        return (
            rng.choice(["the", "of", "and", "in"]) if position % 3 == 1 else pseudo_word
        ) + "." * (position % 11 == 10)

    return " ".join(map(generate_word, range(n_words)))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` tuples with optional language and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_literal_table(
        spark,
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows],
        SCHEMAS["documents"],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ),
    )


def assert_preserves_input_columns(result_df: DataFrame, input_df: DataFrame) -> None:
    rows = result_df.collect()
    assert result_df.columns == input_df.columns
    assert rows and all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def linked_classes(
    ids: list[int], edges: set[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each ID to the lowest ID in its connected component and its degree, using depth-first search."""
    neighbours = {node_id: set() for node_id in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack.extend(neighbours[node])
    return {
        node_id: (roots[node_id], len(neighbours[node_id])) for node_id in neighbours
    }
