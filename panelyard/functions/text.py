"""Text keys: edge whitespace, case, and joined key strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed from the edges of keys: the characters Python's
# str.isspace() accepts -- tab, line feed, vertical tab, form feed, carriage
# return, the separators U+001C..U+001F, space, U+0085, no-break space,
# U+1680, U+2000..U+200A, line and paragraph separators, U+202F, U+205F
# and U+3000.
EDGE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
EDGE_SPACE = r"[\s\x1c-\x1f]"


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.btrim(c.cast("string"), F.lit(EDGE_SPACE_CHARS))


def country_key(c: Column) -> Column:
    """Country as a key: stripped and upper-cased. An empty result is still a key."""
    return F.upper(strip_edges(c))


def indicator_key(c: Column) -> Column:
    """Indicator as a key: stripped, case kept."""
    return strip_edges(c)


def joined_key(*cols: Column | str) -> Column:
    """Key values joined by '|', with nulls written as empty strings."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("|", *parts)
