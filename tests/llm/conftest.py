import pytest


@pytest.fixture
def docs(spark):
    """Build a documents table from (doc_id, text) rows, with columns that no operator should trip over."""

    def build(rows):
        rows = [(i, text, "x", 1, "y") for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, row_key string, n_bytes int, spans string")

    return build
