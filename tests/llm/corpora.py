"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "é É \U0001f600\x00",
    "a b c d",
    "a  b\nc d",
    "\n\n\n\n",
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame, numbered from 0 unless ``ids`` are given."""
    texts = list(texts)
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})
    ).repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values for one column, or tuples for several, ordered by ``doc_id``."""
    rows = df.toArrow().sort_by("doc_id").select(columns).to_pylist()
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values()) for row in rows
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate ``length`` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]
