"""Small synthetic corpora and pure Python reference implementations for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul ΣΟΦΟΣ glued\x1cstill glued",
    "日本語のテキスト 😀😀 \x00 nul",
    "12345 !!! ???",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ri mo ne lu ka si do ver an"
) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(syllables)
    vocabulary = [
        "".join(rng.choices(syllables.split(), k=1 + n % 4)) for n in range(400)
    ]
    weights = [1 / (rank + 3) for rank in range(len(vocabulary))]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=num_words))


def documents(spark, rows: Iterable[tuple], extra_schema: str = "") -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and extra columns in at most three partitions."""
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema}"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns or need escaping."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in ("row", "a.b`c", *names))
    )


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component containing each node."""
    component_by_node = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
