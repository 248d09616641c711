"""Splitting the source's comma-joined flag text into an array."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a flag: Unicode white space plus the
# ASCII file/group/record/unit separators, which Python's str.strip also drops.
_EDGE_SPACE = r"[\s\x1c-\x1f]+"


def trim_unicode(col: Column) -> Column:
    """Remove Unicode white space from both ends (unlike ``trim``, not only spaces)."""
    return F.regexp_replace(col, rf"(?U)^{_EDGE_SPACE}|{_EDGE_SPACE}$", "")


def split_flags(text: Column) -> Column:
    """Split on commas, trim each token, drop empty tokens; keep order and repeats.

    NULL or empty text gives an empty array.
    """
    tokens = F.split(F.coalesce(text, F.lit("")), ",", -1)
    return F.filter(F.transform(tokens, trim_unicode), lambda t: t != F.lit(""))
