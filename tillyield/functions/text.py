"""Text helpers for master data typed at the tills and in the back office."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space the exports carry around names: ASCII space, tab and the
# ideographic space U+3000.
EDGE_WHITESPACE = " \t　"

# The word the tills use for coupons booked as merchandise ("coupon").
COUPON_MARKER = "优惠券"


def trim_edges(col) -> Column:
    """Strip leading and trailing space, tab and U+3000; nothing else changes."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(EDGE_WHITESPACE))


def name_matches(name, keywords=(COUPON_MARKER,)) -> Column:
    """True when the name contains any keyword; a NULL name is false.

    This is the default rule that marks non-sale SKUs such as coupons.
    """
    name = F.col(name) if isinstance(name, str) else name
    hit = F.lit(False)
    for word in keywords:
        hit = hit | name.contains(word)
    return F.coalesce(hit, F.lit(False))
