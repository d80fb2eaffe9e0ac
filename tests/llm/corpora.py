"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql.functions import lit

from slipcast.sources.scratch import create_small_df

SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "pré", "sa", "to", "vü", "zi", "and", "or"]
# Output and intermediate column names that could collide with input columns.
CONFLICTING_COLUMNS = (
    "score",
    "block",
    "rows",
    "size",
    "label",
    "held_out",
    "matches",
    "others",
    "words",
    "_salt",
    "a.b",
)


def random_words(n_words, seed):
    """Return a list of random words with no long repeated passages."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def text(n_words, seed):
    return " ".join(random_words(n_words, seed))


def apply_random_edits(words, n_edits, seed):
    """Return a copy of ``words`` with ``n_edits`` random insertions, deletions or substitutions."""
    rng, words = random.Random(seed), list(words)
    for i in range(n_edits):
        position = rng.randrange(len(words))
        new_words = [f"new{seed}x{i}"]
        n_removed, added = rng.choice([(1, []), (0, new_words), (1, new_words)])
        words[position : position + n_removed] = added
    return words


def reference_tokenize(value):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), value or ""),
    )


def edge_case_rows():
    """Return rows with null, empty, blank, short and very long texts, a null ID, a duplicate row and a duplicate ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "One"),
        (9005, "ÉCOLE\u00a0İ ΟΔΟΣ e\u0301 🚀 漢字\x00\x1c\x85"),
        (9006, text(30_000, "long")),
        (9007, "x" * 50_000),
        (None, text(40, "no id")),
        (9008, text(70, "twice")),
        (9008, text(70, "twice")),
        (9009, text(20, "one")),
        (9009, text(21, "other")),
    ]


def make_documents_df(spark, rows, n_partitions=3):
    """Create a DataFrame of (doc_id, text) rows, plus extra columns whose names collide with the operators' own."""
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string")
    return docs_df.select(
        "*", *[lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMNS]
    ).repartition(n_partitions)


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def sorted_ids(rows):
    """Return the first field of each row, sorted with nulls first."""
    return sorted(
        (row[0] for row in rows), key=lambda value: (value is not None, value)
    )
