import os
import random

import pytest

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo".split()


def prose(rng, n):
    """``n`` made-up words in sentences."""
    words = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: prose, exact and near copies, junk, NULL, empty, blank, very short and very long texts."""
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "two words", "é ü ñ", "a" * 5000, prose(rng, 30000)]
    base = prose(rng, 120).split(" ")
    texts += [" ".join(base)] * 4
    for changes in (1, 2, 4, 6, 9, 15, 30):
        for _ in range(4):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(SYLLABLES)
            texts.append(" ".join(copy))
    texts += [prose(rng, rng.randint(20, 200)) for _ in range(40)]
    texts += [" ".join(f"{w}***" for w in prose(rng, 80).split()) for _ in range(4)]
    texts += [("SAY IT AGAIN NOW OR NEVER AT ALL!! " * 12).strip()] * 2
    rows = [(i * 3 + 1, t, ["en", None][i % 2], ["a", "a", "b", None][i % 4], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")
