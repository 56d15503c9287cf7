import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(rows):
        full = [(*r, *(None,) * (4 - len(r)), "not a shard") for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, shard string")

    return build
