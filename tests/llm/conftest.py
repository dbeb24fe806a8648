import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(sample_market: str) -> str:
    """Return the path to the sample extract, which also contains a 1,000-document corpus."""
    return sample_market


@pytest.fixture(scope="session")
def corpus_texts(corpus: str) -> dict[int, str]:
    documents = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    return {document["doc_id"]: document["text"] or "" for document in documents}
