"""Status predicates for versioned rows.

Statuses arrive untidy (``'A'``, ``'A '``, ``'a'``, ``' A'``, ...).  A row is
active when its status equals ``A`` ignoring case and trailing spaces; a
leading space makes it inactive.  Provision type labels are the one lookup
whose status is also trimmed on the left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_active(status: str | Column = "status") -> Column:
    """``upper(rtrim(status)) = 'A'``; ``rtrim`` strips spaces only."""
    return F.upper(F.rtrim(_col(status))) == F.lit("A")


def is_active_trimmed(status: str | Column = "status") -> Column:
    """Like :func:`is_active` but also ignores leading spaces."""
    return F.upper(F.trim(_col(status))) == F.lit("A")
