import pytest

#: Rows made up for the tests: nulls, empty and wordless texts, repeated rows and ids, a separator sign, one long text.
ODD = [
    (1, "the quick brown fox jumps over the lazy dog again", "en", "a"),
    (1, "the quick brown fox jumps over the lazy dog again", "en", "a"),
    (2, None, None, None),
    (3, "", "en", "b"),
    (4, " \n\t ", "de", "b"),
    (5, "12345 !!! ###", "en", None),
    (6, "ein kurzer Satz über Äpfel und Öl", "de", "c"),
    (7, "Wort " * 40_000, "de", "c"),
    (8, "naïve café 日本語 <|endoftext|> don't", "fr", "a"),
    (None, "a document\x1cwithout an id", "en", "a"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(*row, "x", 1) for row in ODD]
    schema = "doc_id long, text string, lang string, source string, start string, size int"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
