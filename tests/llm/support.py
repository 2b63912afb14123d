"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ke di mo lu ran tes vi zor pha ñu çé".split()

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMN_NAMES = (
    "key row found spans fingerprint class range size group order bytes ids keep label toxic draw"
    " window item_id new_text host path features text_view held_out odd.name"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic multi-line text, deterministic for a given seed."""
    rng = random.Random(seed)
    parts = []
    capitalize_next = True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        parts.append((word.capitalize() if capitalize_next else word) + separator)
        capitalize_next = separator[0] == "."
    return "".join(parts).strip()


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (None, generate_text(9004, 120)),
    (None, generate_text(9005, 120)),
    (None, None),
    (9006, generate_text(9006, 120)),
    (9006, generate_text(9006, 120)),
    (9006, generate_text(9007, 120)),
    (-(2**63), "İß ǅ 😀 e\u0301 \x00 漢字かな \u00a0\u2003 it's  12 <|endoftext|>"),
    (2**63 - 1, generate_text(9008, 30_000)),
    (9009, "x" * 70_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build documents from (id, text) rows, with partly null metadata and colliding columns."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array([text and "en" for _, text in rows], pa.string()),
        "source": pa.array(
            [doc_id and f"s{doc_id % 3}" or None for doc_id, _ in rows], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
    }
    return add_colliding_columns(spark.createDataFrame(pa.table(columns)))


def add_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``COLLIDING_COLUMN_NAMES``."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def read_sample_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    values = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values()))


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples sorted by ``repr``, for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)
