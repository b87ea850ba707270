"""Small made-up documents with the odd rows that every operator must take."""

import pytest

# Made up for the tests: short texts, nulls, repeated rows and columns that carry the names of results.
COPY = "one two three four five six seven eight nine ten"
ROWS = [
    (1, COPY, "en", "a", 48),
    (2, COPY, "en", "a", 48),
    (2, COPY, "en", "a", 48),
    (3, None, "en", None, None),
    (4, "", None, "b", 0),
    (None, "a text without an id", "de", "b", 20),
    (5, " \t\n ", "de", "b", 4),
    (6, "x" * 200_000, "fr", "c", 200_000),
    (7, "größer Ärger 🙂 <|end|> </s>", "de", "c", 28),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def odd_docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
