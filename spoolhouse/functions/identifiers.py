"""Column name helpers: quoting, lookup and snake_case conversion."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts at an uppercase letter that follows a lowercase letter or digit, or that precedes a
# lowercase letter. The pattern behaves the same in the Python and Java regex engines.
_WORD_BOUNDARY_PATTERN = r"(?<=[a-z0-9])(?=[A-Z])|(?<!\A)(?=[A-Z][a-z])"


def snake_case(name: str) -> str:
    """Convert a name to snake_case, preserving spaces and underscores.

    For example, ``PartCADTypeID`` becomes ``part_cad_type_id``.
    """
    return re.sub(_WORD_BOUNDARY_PATTERN, "_", name).lower()


def snake_case_text(name: Column) -> Column:
    """Apply the :func:`snake_case` conversion to the values of a string column."""
    return F.lower(F.regexp_replace(name, _WORD_BOUNDARY_PATTERN, "_"))


def find_column(columns: Iterable[str], target: str | None) -> str | None:
    """Resolve a column name, preferring an exact match to a case-insensitive one."""
    if not target:
        return None
    matches = [name for name in columns if name.lower() == target.lower()]
    return target if target in matches else next(iter(matches), None)


def quoted(name: str) -> str:
    """Quote a name as a Spark identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_column_list(names: Iterable[str], qualifier: str | None = None) -> str:
    """Format names as a SQL column list, so a wide projection needs only one JVM call."""
    return ", ".join(
        f"{qualifier}.{quoted(name)}" if qualifier else quoted(name) for name in names
    )


def column(name: str) -> Column:
    """Reference a top-level column by its literal name, even if it contains special characters."""
    return F.expr(quoted(name))
