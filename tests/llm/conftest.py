"""Small made-up documents, with the odd rows that every operator must take."""

import random

import pytest

WORDS = ("the of and to in a is that it was for on are with as be at this have from or by not but some what there we can out "
         "other were all your when up use word how said each she which do their time if will way about many then them").split()


def prose(seed: int, n: int) -> str:
    """n words; the letters make every run of words its own."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "er", "ing", "ed"]) + draw.choice("abcdefgh") for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """doc_id, text, source: null, empty and long texts, copies, near copies and a passage that documents share."""
    shared, base = prose(1, 80), prose(2, 300)
    near = base.split()
    near[150] = "changed"
    texts = [None, "", " \t\n", "one", "one two three", base, base.replace(" ", "  "), " ".join(near), base.upper(),
             prose(3, 100) + " " + shared, shared + " " + prose(4, 90), "again " * 400, "again " * 400, prose(5, 6000)]
    return [(k, text, None if k % 5 == 4 else f"s{k % 4}") for k, text in enumerate(texts + [prose(k, 60) for k in range(20, 40)])]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows with further columns whose names the operators use themselves."""
    table = [(*row, 1, "x", 0.5) for row in rows]
    return spark.createDataFrame(table, "doc_id long, text string, source string, hash int, size string, score double")
