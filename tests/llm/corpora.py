"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.tables import from_records

# Synthetic edge cases for splitting, case conversion and normalisation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "  leading and trailing  ",
    "tabs\tand\r\nline ends;\r\n\n\n  two spaces \n b",
    "no break   and　 wide   spaces\u0085   x\x1c \x1f y",
    "nul\x00inside \x00 it",
    "ΟΔΥΣΣΕΥΣ İstanbul ẞ ǅ é ́a ﬁn",
    "日本語のテキストと한국어 and 🙂👩‍👩‍👧 \U0001fae9",
    "it's we'LL 'quoted' 1234 ½ ²",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "▁ mark▁ ▁▁of a▁ space",
    "x" * 3_000,
    "again " * 2_000,
]

# Column names that can collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "content",
    "salt",
    "names",
    "mentions",
    "measures",
    "n_words",
    "root",
    "score",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate reproducible sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = "an ble ción de en ing keit lo mé na or que re st th un".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Create a three-partition documents DataFrame that includes `CONFLICTING_COLUMNS`. IDs default to list indices."""
    extras = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    rows = [
        {"doc_id": id_, "text": text, **extras}
        for id_, text in zip(ids or range(len(texts)), texts, strict=True)
    ]
    schema = ", ".join(
        [
            "doc_id long, text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return from_records(spark, rows, schema).repartition(3)
