import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, component_id string"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, with extra columns whose names clash with results."""

    def build(texts, source="a", first=0):
        rows = [(first + i, t, "en", source, len(t or ""), "x", "y") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture
def corpus(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
