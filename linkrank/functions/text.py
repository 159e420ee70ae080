"""Column expressions for crawl text and the text layouts of rank state."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, CR, LF and
# form feed.  Every other character (U+00A0, full-width digits, ...) belongs
# to a token.
TOKEN_PATTERN = r"[^ \t\r\n\f]+"

# Pages whose id is shorter than this are dropped from the ranking graph.
MIN_PAGE_ID_LENGTH = 3


def tokens(line: Column) -> Column:
    """Split a line into its whitespace-separated tokens (empty array for null)."""
    return F.coalesce(
        F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def first_token(line: Column) -> Column:
    """The first token of a line, or the empty string for a blank line.

    An anchored match that stops at the first token, so filters on the page id
    never split the whole (possibly very long) line.
    """
    return F.coalesce(F.regexp_extract(line, r"^[ \t\r\n\f]*([^ \t\r\n\f]*)", 1), F.lit(""))


def head(arr: Column) -> Column:
    """First element of a non-empty array."""
    return F.element_at(arr, 1)


def tail(arr: Column) -> Column:
    """All elements after the first, in order; empty when there are none."""
    return F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))


def _strip_zeros(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", ".0")


def plain_decimal(x: Column) -> Column:
    """Shortest decimal that reads back to the same double, never in E notation.

    Spark prints doubles with the shortest round-trip digits but switches to
    ``1.0E-4`` style outside [1e-3, 1e7).  Casting to decimal keeps those
    digits, so the fallback only has to move the point and trim zeros.  Values
    beyond what a 38-digit decimal holds exactly (below 1e-20 or from 1e28 on)
    keep Spark's E notation.
    """
    s = x.cast("string")
    # try_cast: values beyond the decimal range keep Spark's own text instead of failing
    big = _strip_zeros(x.try_cast("decimal(38,10)").cast("string"))
    small = _strip_zeros(x.try_cast("decimal(38,37)").cast("string"))
    return (
        F.when(x.isNull(), F.lit(None))
        .when(~s.contains("E"), s)
        .when(F.abs(x) >= 1, F.coalesce(big, s))
        .when(F.abs(x) >= 1e-20, F.coalesce(small, s))
        .otherwise(s)
    )


def truncated_fixed(x: Column, decimals: int = 8, printed: int = 10) -> Column:
    """Cut ``x`` toward zero to ``decimals`` places and print ``printed`` places.

    The cut works on the shortest decimal form of the double (kept exactly by
    a decimal cast), so 0.575 prints as 0.5750000000, not 0.5749999900.
    """
    # precisions kept small enough that Spark's decimal arithmetic stays exact
    exact = x.try_cast("decimal(30,16)")
    shifted = exact * F.lit(10**decimals).cast("decimal(9,0)")
    cut = F.when(exact >= 0, F.floor(shifted)).otherwise(F.ceil(shifted)).cast("decimal(28,0)")
    unit = F.lit(10.0**-decimals).cast(f"decimal({decimals + 1},{decimals})")
    text = (cut * unit).cast(f"decimal(38,{printed})").cast("string")
    # from 1e14 on a double has no digits left at the 8th decimal; print it as it is
    return F.when(x.isNull(), F.lit(None)).otherwise(F.coalesce(text, F.format_string(f"%.{printed}f", x)))


def state_line(page: Column, rank: Column, out_degree: Column, neighbors: Column) -> Column:
    """Rank-state text: ``page TAB rank degree t1 t2 ...`` or ``page TAB rank``."""
    links = F.concat_ws(" ", neighbors)
    return F.when(
        out_degree > 0,
        F.concat(page, F.lit("\t"), plain_decimal(rank), F.lit(" "), out_degree.cast("string"), F.lit(" "), links),
    ).otherwise(F.concat(page, F.lit("\t"), plain_decimal(rank)))


def pair_line(page: Column, rank: Column, prev_rank: Column) -> Column:
    """Rank-pair text: ``page TAB rank SPACE prev_rank SPACE``."""
    return F.concat(page, F.lit("\t"), plain_decimal(rank), F.lit(" "), plain_decimal(prev_rank), F.lit(" "))
