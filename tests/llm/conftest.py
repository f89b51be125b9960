import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table from {doc_id: text} or [(doc_id, text)], with columns
    whose names could clash with the operators' own."""
    def make(texts):
        rows = [(i, t, "en", "made up", None if t is None else len(t), 7, "x") for i, t in (texts.items() if isinstance(texts, dict) else texts)]
        return spark.createDataFrame(rows, DOCUMENT + ", kept int, row string")
    return make
