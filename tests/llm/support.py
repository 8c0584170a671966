"""Helpers for building small document DataFrames. All texts are synthetic."""

import random

from tickerloom.session import create_local_df

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "size",
    "start",
    "score",
    "copies",
    "bucket",
    "spans",
    "_key",
    "a.b",
)


def documents(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a repartitioned DataFrame from ``rows`` with ``CONFLICTING_COLUMNS`` appended."""
    df = create_local_df(spark, rows, schema).repartition(partitions)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def random_text(seed, n_words, vocab_size=5000):
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_words(text, *positions):
    """Replace the words at the given positions with unique placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}of{'and'.join(map(str, positions))}"
    return " ".join(words)


def rows_by_doc_id(df):
    """Collect a DataFrame into a dict of rows keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def sorted_tuples(rows):
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
