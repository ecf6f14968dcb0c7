"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from airtally.llm.queries import VOCABULARY
from airtally.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def sample_texts(data_dir) -> dict[int, str]:
    """Return the sample document texts, keyed by ``doc_id``."""
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture(scope="session")
def sample_pages(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/pages.parquet").to_pylist()


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(VOCABULARY)
