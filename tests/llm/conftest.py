import pytest

ODD_TEXTS = [None, "", " ", "\n\n", "one", "é ü ß", "a b c d e f g h i j", "same line\nsame line\nother",
             "x" * 50_000, "word " * 30_000]


@pytest.fixture
def odd_docs(spark):
    """Documents made up for the tests: null and repeated ids, null, empty and very long texts, clashing columns."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else f"src{i}", "x", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[7], (None, "no id here", "en", "src1", "x", 1), (40, "same line\nsame line\nother", "en", "src1", None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, fingerprint string, n_words int")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
