"""Shared test corpus builders and brute-force reference implementations. All texts are synthetic."""

import random
import re
from itertools import combinations

from pyspark.sql.functions import lit

from wardlake.sources.local import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "...",
    "É K İ ß 😀 \x00   \xa0x",
    "one",
    "x" * 70_000,
    "a b " * 20_000,
]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "key",
    "Key_",
    "node",
    "row",
    "piece",
    "fields",
    "earlier",
    "removed",
    "bucket",
    "tokens",
    "a.b",
]


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from texts (with IDs from 0) or ``(doc_id, text)`` pairs, adding ``CONFLICTING_COLUMNS``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = create_local_df(spark, rows, "doc_id long, text string")
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS}).coalesce(
        partitions
    )


def assert_extra_columns_unchanged(rows):
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def prose(seed, length, vocabulary=3000):
    """Generate a text of ``length`` synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        generate_word(int(vocabulary ** rng.random())) for _ in range(length)
    )


def generate_word(word_id):
    rng = random.Random(word_id)
    return "".join(
        rng.choice("bdfgklmnprstv") + rng.choice("aeiouäé")
        for _ in range(rng.randint(1, 4))
    )


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_components(items, is_linked):
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and is_linked(items[i], items[j]):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
