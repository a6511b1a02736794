import random

import pytest

# Made-up texts; other columns carry names that operators use themselves.
SCHEMA = "doc_id bigint, text string, id string, name string, key bigint, n_words string, places int, size double"


def make_docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, 1, "n", 2, 0.5) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def texts():
    """Odd and ordinary texts by id: NULL, empty, blank, very long, repeated within and across documents."""
    r = random.Random(7)
    word = lambda: "".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randrange(2, 9)))
    sentence = lambda n: " ".join(word() for _ in range(n))
    base, passage = sentence(200), sentence(60)
    near = base.split()
    near[100] = "changed"
    out = [None, "", " \n\t ", "one", "two words", "Zoë isn't <|endoftext|> here, 漢字 12!", base, base, " ".join(near),
           base.upper(), sentence(80) + " " + passage + " " + sentence(30), sentence(50) + "\n" + passage,
           " ".join([passage] * 5), "a " * 3000, "x" * 5000, sentence(3000) + "\n" + passage]
    return dict(enumerate(out)) | {100 + i: sentence(r.randrange(1, 120)) for i in range(40)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    return make_docs(spark, texts.items()).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_docs(spark, [])
