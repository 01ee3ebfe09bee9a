import pytest

TEXT_SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source), with a column whose name operators use."""

    def make(rows, parts=3):
        rows = [(*row, "a")[:3] + ("clash",) for row in rows]
        return spark.createDataFrame(rows, TEXT_SCHEMA).repartition(parts)

    return make
