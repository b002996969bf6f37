"""Synthetic text data for tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ba ko ri mu te sha lin dor ve nu pla zi".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "a",
    "  two  spaces \n\n and\ttabs\r\n ",
    "It's they'RE we'll 'd '' 1234 5.5%",
    "naïve café ΟΔΟΣ İstanbul ǅ ß ﬁ",
    "é ́x no break    wide　 \u0085 next   ᠎ \x1c \x1f x",
    "日本語のテキスト、空白なし。😀👍🏽 \U0001d4d0",
    "nul\x00 inside \x00",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|>",
    "aaaaaaa ooooooooooooooooooooo !!!!!!! ..... abababababa",
    "x" * 20_000,
]


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate random pseudo-words grouped into sentences and lines."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [". ", ".\n", ", "]
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(20)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use internally."""
    column_names = (
        "row counts count set member cell root size shingles ids decoded score lang_pred secrets"
        " slot shard piece start length offset sequence_id pool part kept run vector draw n_words"
        " familiar"
    )
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})
