"""Helpers for the log positions (LSNs) and update masks of CDC rows.

LSNs are 10 bytes long and compared as binary. Strings are only for display and the watermark log.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_BYTES = 10

# Masks of any length are read in words of this many bits, which fit in a non-negative bigint.
MASK_WORD_BITS = 56
_WORD_BYTES = MASK_WORD_BITS // 8

_POSITION_HEX_PATTERN = rf"(?i)\A0x[0-9a-f]{{{2 * POSITION_BYTES}}}\z"


def format_position(position: bytes) -> str:
    """Format an LSN as ``0x``-prefixed lowercase hex, which preserves its sort order."""
    return f"0x{position.hex()}"


def position_text(position: Column | str) -> Column:
    """Format an LSN column in the same way as :func:`format_position`."""
    return F.concat(F.lit("0x"), F.lower(F.hex(position)))


def parse_position(text: Column) -> Column:
    """Parse an LSN from ``0x`` plus 20 hex digits (case-insensitive); null for any other format."""
    return F.when(
        text.rlike(_POSITION_HEX_PATTERN),
        F.unhex(F.substring(text, 3, 2 * POSITION_BYTES)),
    )


def mask_word_indices(mask: Column) -> Column:
    """Return a mask's word indices (0 is least significant). A null or empty mask has one word."""
    last_index = F.greatest(((F.length(mask) - 1) / _WORD_BYTES).cast("int"), F.lit(0))
    return F.sequence(F.lit(0), last_index)


def mask_word(mask: Column, word_index: Column) -> Column:
    """Extract one word of a big-endian mask as a bigint; null for a null or empty mask."""
    end = F.length(mask) - word_index * _WORD_BYTES
    size = F.least(end, F.lit(_WORD_BYTES))
    return F.conv(F.hex(F.substring(mask, end - size + 1, size)), 16, 10).cast("long")


def mask_has_bit(mask: Column, bit: Column) -> Column:
    """Check whether ``bit`` is set in a mask (0 is least significant). False if out of range."""
    word = mask_word(mask, F.floor(bit / MASK_WORD_BITS).cast("int"))
    return F.when(bit >= 0, F.getbit(word, bit % MASK_WORD_BITS)).eqNullSafe(1)
