"""Text helpers: null handling and Unicode-aware stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true (29 characters).
# Spark's trim() only removes the ASCII space, so stripping uses this set.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, like Python's str.strip()."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))


def blank(col: Column | str) -> Column:
    """A null text value read as the empty string."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def null_if_blank(col: Column | str) -> Column:
    """The empty string read as null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
