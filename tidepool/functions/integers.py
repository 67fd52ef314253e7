"""Strict integer parsing for command arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer: an optional leading minus, then ASCII digits only, nothing else.
INTEGER_TEXT = r"\A-?[0-9]+\z"


def strict_long(text: Column | str) -> Column:
    """The text as a 64-bit integer when it is exactly a base-10 integer within range, else null.

    Spark's own cast would trim spaces; here `` 7`` and ``1e3`` are rejected, and
    values beyond 64 bits become null through ``try_cast``.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))
