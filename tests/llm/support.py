"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)

# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key row rest size score words body label origin weight group draw n_words kept node at"
    " times use rank_no scan template cell digest width piece a.b"
).split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"map('extra', '{name}') AS `{name}`" for name in CLASHING_COLUMNS)
    )


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition corpus with clashing columns from ``(doc_id, text[, lang, source])``."""
    records = [dict(zip(_CORPUS_SCHEMA.names, (*row, "en", "web"))) for row in rows]
    table = pa.Table.from_pylist(records, _CORPUS_SCHEMA)
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(f"{word_id}w" for word_id in word_ids)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and long texts, and duplicate rows and IDs."""
    return [
        (9001, None, None, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "One"),
        (9005, "İ K ſ ÄÖ ü 😀 x\x00y\x1cz\x85 " * 3, None, "web"),
        (9006, generate_text(9006, 120_000), "en", None),
        (9007, generate_text(9007, 30)),
        (9007, generate_text(9007, 30)),
        (9008, generate_text(1, 40)),
        (9008, generate_text(2, 50)),
        (None, generate_text(3, 60)),
        (-(2**63), generate_text(4, 20)),
    ]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def auc(positives: list[float], negatives: list[float]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, counting ties as half."""
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)
