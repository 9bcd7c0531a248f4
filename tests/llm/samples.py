"""Small test corpora and shared helpers. All texts defined here, including the corrupted ones, are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_dir

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept node root row key spans digest size shard slot start end ids task word n count toxic labels n_words "
    "failure_bits fingerprint component_id lang_pred x0 keys base predicted leaf copies odd.name"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate a text of `n_words` words, each with one to four random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two Words",
    "﻿ÉÀ İ ß ΟΔΟΣ é ́ 漢字 𝒳y 🙂🙂 it's 'll no break\u0085 \x1c\x00\x7f end  \n\n ",
    "1234 5.6 !!! ### <|endoftext|>",
    "a b c d e a b c d e f\na b c d e a b c d e f\n\n \nlast\r\nlast",
    "z" * 30_001,
    generate_text(0, 70_000),
]


def make_edge_case_rows(*texts: str | None) -> list[tuple]:
    """Return (doc_id, text) rows for `texts` and the edge cases, plus a duplicate row, its text under another id and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (900, generate_text(1, 40)),
        (900, generate_text(1, 40)),
        (-5, generate_text(1, 40)),
        (None, generate_text(2, 40)),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, lang[, source]]) rows, with extra columns to expose name collisions."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def load_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Load all rows of a sample table."""
    return pq.read_table(f"{sample_dir(scale)}/{table_name}.parquet").to_pylist()


def canonicalize_rows(rows) -> list[str]:
    """Return rows as sorted strings for order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)


def groups_of(n_nodes: int, edges) -> list[int]:
    """Return the smallest node index in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for left, right in edges:
        low, high = sorted([find_root(left), find_root(right)])
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def min_component_ids(ids: list[int | None], edges) -> list[int | None]:
    """Return the smallest non-null id in each node's connected component."""
    roots = groups_of(len(ids), edges)
    min_id_by_root = {}
    for root, node_id in zip(roots, ids):
        if node_id is not None:
            min_id_by_root[root] = min(node_id, min_id_by_root.get(root, node_id))
    return [min_id_by_root.get(root) for root in roots]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
