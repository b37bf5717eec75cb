"""Test corpus builders: synthetic languages and edge-case rows shared by all operator tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ra", "ne", "so", "pa"),
    "bb": ("sch", "ung", "keit", "ö", "ver", "ach", "tz", "ein"),
    "cc": ("eau", "é", "ment", "oi", "que", "aux", "ç", "ier"),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "added",
    "block",
    "digest",
    "hashes",
    "kept",
    "leaks",
    "n_bytes",
    "n_tokens",
    "original",
    "place",
    "row",
    "Score",
    "secrets",
    "target",
    "trusted",
    "words",
    "a.b",
)


def prose(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random text in a synthetic language."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace up to `num_edits` randomly chosen words in the text."""
    rng, words = Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(4)}"
    return " ".join(words)


LONG_TEXT = prose(99, 420_000)

EDGE_CASE_ROWS = [
    (1, prose(1, 80)),
    (2, None),
    (3, ""),
    (4, " \t\n "),
    (5, prose(1, 80)),
    (6, prose(2, 80, "bb")),
    (6, prose(2, 80, "bb")),
    (None, prose(3, 80, "cc")),
    (None, None),
    (-7, "\0 語 😀\u00a0É 12"),
    (8, LONG_TEXT),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    padded = ((*row, None)[:3] for row in rows)
    records = [(*row, None, None if row[1] is None else len(row[1])) for row in padded]
    return frame(spark, records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with those used by the operators."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
