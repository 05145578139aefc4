"""Text expressions used to classify products and clean ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The word that marks a renewal product, matched case-insensitively anywhere in the name.
RENEWAL_KEYWORD = "renewal"

SEGMENTS = ("new", "renewal", "all")


def is_renewal(product: Column, keyword: str = RENEWAL_KEYWORD) -> Column:
    """True when the lower-cased product name contains the keyword anywhere."""
    return F.lower(product).contains(keyword.lower())


def segment_of(product: Column) -> Column:
    """``renewal`` or ``new`` for a product name."""
    return F.when(is_renewal(product), F.lit("renewal")).otherwise(F.lit("new"))


def in_segment(product: Column, segment: Column | str) -> Column:
    """Whether a product belongs to a segment (``new``, ``renewal`` or ``all``).

    ``segment`` may be a literal or a column, so one plan can serve several
    campaign configurations at once.
    """
    seg = F.lit(segment) if isinstance(segment, str) else segment
    renewal = is_renewal(product)
    return (seg == "all") | ((seg == "renewal") & renewal) | ((seg == "new") & ~renewal)


def strip_blanks(text: Column) -> Column:
    """Text with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def has_surrounding_blanks(text: Column) -> Column:
    return text.rlike(r"^\s|\s$")
