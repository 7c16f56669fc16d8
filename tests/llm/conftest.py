"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    """Return the path to a realistic corpus of 1,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_corpus: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_corpus}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(sample_corpus: str) -> dict[int, dict]:
    rows = pq.read_table(f"{sample_corpus}/labels.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
