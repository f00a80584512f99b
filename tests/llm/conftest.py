import os

import pytest

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch maple north ocean prairie quartz river stone tundra".split()


def prose(seed, n):
    """Repeatable sentences of ``n`` invented words, made up for the tests."""
    state, words = seed * 2654435761 % 2**32 or 1, []
    for _ in range(n):
        state = (state * 1103515245 + 12345) % 2**31
        words.append(WORDS[(state >> 16) % 20] + WORDS[(state >> 8) % 20][: state % 4])
    return " ".join(words)


@pytest.fixture
def documents(spark):
    """Rows with NULLs, empty, blank, repeated and very long texts, and columns whose names the jobs use themselves."""

    def make(texts):
        rows = [(k, text, "en", "host", 0, "x") for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words string")

    return make


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD_TEXTS = [None, "", " \n\t", "a", "É ß 中文 😀", "x" * 70_000, prose(1, 20_000), "same text here", "same text here"]
