import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table, with a clashing extra column, from (doc_id, text[, source]) rows."""

    def build(*rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "a", 7) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, size int")

    return build
