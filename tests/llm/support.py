"""Helpers for building small synthetic corpora to test the text operators."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "É é 😀 x\0y",
    "z" * 70_000,
    "\n\n",
    "a b c d",
    "A B C D",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row code slot bucket entry size token count rank _rank key line place spans words _words _spans _lines _dropped "
    "_record _placement _item _place _leaks _blocks _salt component fingerprint statistics target item partition "
    "stem suffix pages _judgement section copy through rows"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def generate_random_words(
    rng: Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    """Generate ``count`` random words."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions applied."""
    words = list(words)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + num_removed] = generate_random_words(rng, num_added)
    return words


def documents(
    spark: SparkSession, texts: dict[int, str | None] | list[tuple]
) -> DataFrame:
    """Create a DataFrame of document IDs and texts with up to three partitions."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def numbered(texts: list[str | None], seed: int = 0) -> dict[int, str | None]:
    """Assign unique, shuffled IDs to the texts, including negative values and the int64 minimum and maximum."""
    ids = [
        -(2**63),
        2**63 - 1,
        *Random(seed).sample(range(-1000, 10 * len(texts)), len(texts)),
    ][: len(texts)]
    Random(seed).shuffle(ids)
    return dict(zip(ids, texts, strict=True))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each conflicting column with its name as its value, plus a map column, which can't be hashed or sorted."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
        | {"tags": F.create_map(F.lit("a"), F.lit(1))}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged in the collected rows."""
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert all(row["tags"] == {"a": 1} for row in rows)
