"""Small document tables with odd rows, shared by the tests of the corpus operators."""

import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Invented documents: copies, near copies, shared passages, nulls, empties and a long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, base = prose(120), prose(80)
    near = base.split()
    near[40] = "changed"
    return {
        1: base, 2: base, 3: " ".join(near), 4: None, 5: "", 6: "two words", 7: "Two\tWORDS",
        8: prose(30) + shared + prose(20), 9: prose(10) + "\n" + shared, 10: prose(3000), 11: "spin " * 300, 12: " \n ",
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with extra columns whose names the operators use inside."""
    rows = [(i, t, "row", 1.0) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, kind string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
