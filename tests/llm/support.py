"""Helpers for building small test corpora. All text is synthetic."""

import random

from holdover.frames import create_local_df
from tests.support.frames import collect_tuples

SYLLABLES = [
    "an",
    "ble",
    "ch",
    "eau",
    "er",
    "ing",
    "on",
    "ré",
    "st",
    "th",
    "tion",
    "ü",
    "wh",
]

# Nonsense words used as synthetic insults in the tests.
INSULTS = ["grumblix", "zorkface", "plonkwit"]

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "doc",
    "variant",
    "key",
    "start",
    "count",
    "size",
    "score",
    "fingerprint",
    "term",
    "label",
    "kept",
    "row",
]
CONFLICTING_COLUMNS += ["_salt", "_n_salts", "_key_hash", "slot", "origin", "with.dot"]


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def insulting(rng: random.Random, n_words: int) -> str:
    words = prose(rng, n_words).split()
    words[rng.randrange(n_words)] = rng.choice(INSULTS)
    return " ".join(words)


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples, adding the conflicting columns."""
    schema = ", ".join(
        [
            "doc_id long, text string, source string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return create_local_df(
        spark,
        [(*row, "web")[:3] + ("extra",) * len(CONFLICTING_COLUMNS) for row in rows],
        schema,
    )


def make_edge_case_rows(rng: random.Random, long_words: int = 30_000) -> list[tuple]:
    """Return rows covering null, blank and very long text, a duplicate row, and null or duplicate IDs."""
    duplicate_text = prose(rng, 120)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, prose(rng, long_words)),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, prose(rng, 90)),
        (9007, prose(rng, 80)),
        (None, prose(rng, 70)),
        (None, None),
        (-4, "É É \x00 😀 İK x\x1cy"),
    ]


def sample_documents(spark, sample_dir) -> list[tuple]:
    return collect_tuples(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select(
            "doc_id", "text", "source"
        )
    )
