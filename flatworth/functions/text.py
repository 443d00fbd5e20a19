"""Whitespace checks and normalization for name columns."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, ltrim, regexp_replace, trim, when

# Padding characters that producers add around names: space, tab, carriage return, line feed and no-break space.
PADDING = " \t\r\n\u00a0"

# All code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_padding(text_col: str) -> Column:
    """Collapse each run of padding characters to a single space and trim both ends."""
    # Most names contain only single spaces, and substring checks detect that much faster than a regex.
    needs_cleanup = reduce(
        or_,
        (
            col(text_col).contains(substring)
            for substring in ["  ", *PADDING.replace(" ", "")]
        ),
    )
    return trim(
        when(needs_cleanup, regexp_replace(text_col, f"[{PADDING}]+", " ")).otherwise(
            col(text_col)
        )
    )


def is_blank(text_col: str) -> Column:
    """Check whether the text is empty or contains only padding characters."""
    return ltrim(text_col, lit(PADDING)) == ""


def is_padded(text_col: str) -> Column:
    """Check whether the text has leading or trailing padding."""
    return btrim(text_col, lit(PADDING)) != col(text_col)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. By default, Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))
