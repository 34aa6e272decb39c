"""Synthetic text generators and edge-case rows that every corpus operator must handle."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "sk val or heim ung stra ek ny".split(),
    "south": "la mi ro zza ne ti go pu".split(),
    "east": "жи во ра ско не лю ты ща".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "  Two   WORDS \n",
    "naïve Straße İSTANBUL ΟΔΟΣ é   　x",
    "日本語のテキスト、🙂👩‍👩‍👧 \U000e0041",
    "nul\x00byte \x1c \x85 � ﻿",
    "it's 12,345.678 -- <s> </s> <unk> <0x41> <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "▁mark ▁ ▁▁  x▁ y",
]

# Column names that collide with the operators' internal or output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "key",
        "size",
        "group",
        "set",
        "count",
        "hash",
        "label",
        "checksum",
        "row",
        "draw",
    ),
    *(
        "Score",
        "sketch",
        "slot",
        "n_tokens",
        "_fields",
        "_listed",
        "_prediction",
        "a.b",
        "c`d",
    ),
)


def prose(draw: random.Random, words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words)
    )


def junk(draw: random.Random, words: int) -> str:
    """Generate low-quality text with excess symbols, or in all caps with exclamation marks."""
    if draw.random() < 0.5:
        return prose(draw, words).replace(" ", draw.choice(["### ", "$$$ "]))
    return prose(draw, words).upper().replace(" ", "!! ")


def apply_random_edits(draw: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = draw.randrange(len(words))
        words[index : index + draw.randint(0, 1)] = prose(
            draw, draw.randint(0, 2)
        ).split()
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return ``EDGE_CASE_TEXTS`` rows plus very long texts, a duplicate, and null and extreme IDs."""
    long_texts = [prose(random.Random(0), 60_000), "a" * 100_000]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *long_texts]))
    return [
        *rows,
        rows[3],
        (None, "no id"),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]


def with_conflicting_columns(frame, rows: list[tuple], schema: str = DOCUMENT_SCHEMA):
    extra_schema = ", ".join(
        f"`{name.replace('`', '``')}` string" for name in CONFLICTING_COLUMNS
    )
    return frame(
        [(*row, *CONFLICTING_COLUMNS) for row in rows], f"{schema}, {extra_schema}"
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()]


def shingles_of(words: list[str], width: int = 5) -> set[tuple]:
    starts = range(min(len(words), max(len(words) - width + 1, 1)))
    return {tuple(words[start : start + width]) for start in starts}


def uses_python_udf(plan: str) -> bool:
    return re.search("Python|Pandas|Arrow", plan) is not None
