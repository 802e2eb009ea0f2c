"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support.rows import create_df

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé wa".split()

# Extra columns whose names deliberately collide with output and intermediate columns.
CONFLICTING_COLUMNS = {
    "score": 1,
    "row": 2,
    "document": 3,
    "line": 4,
    "ids": 5,
    "kept": 6,
    "removed": 7,
    "a.b": 8,
}


def random_sentence(rng: random.Random, num_words: int) -> str:
    """Generate a sentence of `num_words` random words."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def article(rng: random.Random, lines: int = 5) -> str:
    """Generate an article with one random sentence per line."""
    return "\n".join(random_sentence(rng, rng.randint(12, 30)) for _ in range(lines))


def junk(rng: random.Random, lines: int = 5) -> str:
    """Generate a low-quality article with all-caps text, symbol noise or menu separators."""
    text = article(rng, lines)
    return rng.choice(
        [
            text.upper().replace(" ", "!! "),
            text.replace(" ", "$$$ "),
            text.replace(" ", " | "),
        ]
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    rng = random.Random(7)
    duplicate_row = (5, article(rng, 2))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\n"),
        (4, article(rng, 1500) + " " + "x" * 50_000),
        duplicate_row,
        duplicate_row,
        (6, random_sentence(rng, 9)),
        (6, random_sentence(rng, 9)),
        (None, random_sentence(rng, 14)),
        (None, None),
        (-7, "ΟΔΟΣ İ é 😀 漢字\x00\x0b<|endoftext|> It's 42!"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame that includes the extra `CONFLICTING_COLUMNS`."""
    extra_schema = ", ".join(f"`{name}` int" for name in CONFLICTING_COLUMNS)
    return create_df(
        spark,
        [(*row, *CONFLICTING_COLUMNS.values()) for row in rows],
        f"doc_id long, text string, {extra_schema}",
    ).coalesce(2)


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]], label_col: str
) -> DataFrame:
    """Create a labels DataFrame with `doc_id` and a single label column."""
    return create_df(spark, rows, f"doc_id long, {label_col} int")
