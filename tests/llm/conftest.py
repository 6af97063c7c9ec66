import random

import pytest

SCHEMA = "doc_id long, text string, n_words string, doc string, length string"


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: random words, copies, near copies, shared lines, NULL and blank texts, repeated rows."""
    rng = random.Random(1)
    words = ["the", "river", "runs", "größe", "日本", "a", "stone", "over", "Night", "x1"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [line(14) for _ in range(4)]
    texts = ["\n".join(line(rng.randint(1, 20)) for _ in range(rng.randint(1, 9))) for _ in range(40)]
    texts += ["\n".join([line(9), *shared, line(9)]) for _ in range(6)] + texts[:5]
    texts += [texts[7] + " end", "", None, " \n\t", "a" * 450, "one", "&&& ### " * 60, "word " * 3000]
    rows = [(i * 3, text, "clash", None, "") for i, text in enumerate(texts)]
    return rows + rows[2:4]


@pytest.fixture(scope="session")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def texts(odd_rows):
    """The text of each id, in order of id."""
    return {row[0]: row[1] for row in sorted(odd_rows, key=lambda r: r[0])}


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
