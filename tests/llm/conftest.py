import pytest

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="session")
def rows(spark):
    """Documents made up for the tests: copies, near copies, shared passages, odd and empty texts, an extra column."""
    long = " ".join(WORDS[:200])
    near = " ".join([*WORDS[:199], "other"])
    texts = [long, None, "", long, near, "  \n\t ", "short text", "short text", "A a a a a A", "é" * 80 + " " + " ".join(WORDS[200:260]), "x " + " ".join(WORDS[200:300]), " ".join(WORDS[300:] * 40)]
    return [(i * 7, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "part", "spans", "extra") for i, t in rows], "doc_id long, text string, part string, secrets string, _rank string").repartition(3)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")
