import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, shard string"


@pytest.fixture(scope="session")
def odd_rows():
    """Rows made up for the tests: nulls, blanks, ties, repeats, a very long text and shared lines."""
    shared = "This very line stands in many documents"
    prose = " ".join(f"word{i % 97} and term{i % 89}" for i in range(60))
    rows = [
        (1, prose, "en", "a"),
        (2, prose, "en", "a"),
        (3, prose.replace("term5 ", "other "), "en", "b"),
        (4, None, "en", "b"),
        (5, "", None, None),
        (6, " \t\n ", "de", None),
        (7, f"{shared}\nfirst own line of seven\n  {shared.upper()}  ", "en", "a"),
        (8, f"{shared}\nonly eight has this line", "en", "c"),
        (9, f"{shared}\n{shared}\nÜber Straße — 東京 ▁ 😀\x00", None, "c"),
        (10, " ".join(f"w{i}" for i in range(30_000)), "de", "a"),
        (11, "All rights\nreserved. Released under the MIT License.", "en", "a"),
        (11, "All rights\nreserved. Released under the MIT License.", "en", "a"),
        (None, shared, "en", "a"),
        (12, "x", "en", "a"),
    ]
    return [(*row, 7, 1, "extra") for row in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def small_docs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")
