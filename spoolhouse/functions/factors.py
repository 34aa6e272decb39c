"""Factors used to compute factored diameter inches (FDI), the shop's measure of welding work."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Material class -> (phrase to match, labour factor), in order of precedence.
MATERIALS = {
    "carbon": ("CARBON STEEL", 1.0),
    "stainless": ("STAINLESS STEEL", 2.0),
}

_PADDED_NUMBER_PATTERN = (
    r"(?U)\A\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)


def nominal_size(text: Column) -> Column:
    """Parse a manually entered pipe size such as ``.75"`` as a float; null if not a plain number.

    The regex rejects values that a cast alone would accept: ``1d``, ``28f``, ``inf`` and ``nan``.
    """
    return F.regexp_extract(
        F.replace(text, F.lit('"')), _PADDED_NUMBER_PATTERN, 1
    ).try_cast("float")


def material_class(group: Column) -> Column:
    """Return the first ``MATERIALS`` class whose phrase is in ``group``, ignoring case, or null."""
    upper_group = F.upper(group)
    return F.coalesce(
        *[
            F.when(upper_group.contains(phrase), name)
            for name, (phrase, _) in MATERIALS.items()
        ]
    )


def material_factor(group: Column) -> Column:
    """Return the labour factor for the group's :func:`material_class`, or null if none matches."""
    upper_group = F.upper(group)
    return F.coalesce(
        *[
            F.when(upper_group.contains(phrase), factor)
            for phrase, factor in MATERIALS.values()
        ]
    )


def factored_inches(size: Column, wall: Column, material: Column) -> Column:
    """Multiply the nominal size by the wall and material factors; null if any input is null."""
    return (size * wall * material).cast("float")
