"""Small synthetic corpora with edge-case rows for testing the corpus operators."""

import random
import re

from peerlake.operators.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "block",
    "host",
    "words",
    "size",
    "node",
    "kept",
    "held_out",
    "_salt",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Été İ \u212a 🦉 a\u00a0b \x1c c\x00d",
    "x" * 100_000,
    "la " * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    def make_word(word_id: int) -> str:
        return "".join(
            "ta ri mo ké su len dor vi aß po".split()[int(d)] for d in str(word_id)
        )

    return [make_word(rng.randrange(vocab_size)) for _ in range(count)]


def make_document_rows(texts: list, seed: int = 0) -> list[tuple]:
    """Assign random IDs to the given and edge-case texts; add a duplicate and a null-ID row."""
    ids = random.Random(seed).sample(
        range(-50, 2**40), len(texts) + len(EDGE_CASE_TEXTS)
    )
    rows = list(zip(ids, [*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, texts[1])]


def make_df(spark, rows, schema: str):
    column_names = [column.split()[0] for column in schema.split(",")]
    rows = create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )
    return rows.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    ).coalesce(2)


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, plus CONFLICTING_COLUMNS."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)
