"""Word shingles as built-in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimiser may otherwise inline an expression into a lambda, re-evaluating it per element.
    """
    return F.transform(F.array(value), body)[0]


def whitespace_words(text: Column) -> Column:
    """Lowercase the text and split it on whitespace."""
    return F.array_remove(F.split(F.lower(text), r"\s+"), "")


def alphanumeric_words(text: Column) -> Column:
    """Split the text into lowercase alphanumeric words, ignoring punctuation and whitespace."""
    return F.array_remove(F.split(F.lower(text), r"[^a-z\p{L}\p{M}\p{N}]+"), "")


def shingles(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine(word, ...)`` to each sliding window of ``width`` words.

    Order and duplicates are preserved. Fewer than ``width`` words produce one null-padded shingle,
    and an empty array produces none.
    """

    def build_shingles(all_words: Column) -> Column:
        count = F.least(
            F.size(all_words), F.greatest(F.size(all_words) - width + 1, F.lit(1))
        )
        return F.transform(
            F.array_repeat(F.lit(0), count),
            lambda _, start: combine(
                *[F.get(all_words, start + offset) for offset in range(width)]
            ),
        )

    return let(words, build_shingles)


def shingle_hashes(words: Column, width: int) -> Column:
    return shingles(words, width, F.xxhash64)


def shingle_texts(words: Column, width: int) -> Column:
    return shingles(
        words, width, lambda *shingle_words: F.concat_ws(" ", *shingle_words)
    )
