import pytest


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return the path to a corpus of 1,000 documents, their labels and some conversations."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def small_corpus(data_dir):
    """Return the path to a corpus of 200 documents, their labels and some conversations."""
    return f"{data_dir}/sf0.001"
