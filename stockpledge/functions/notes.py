"""Reading the forecast note ``<ref>_<qty>_<frequency>_<requestor>``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def separator_count(text: Column, sep: str = "_") -> Column:
    """Number of occurrences of ``sep`` in ``text``; NULL for NULL text."""
    return F.regexp_count(text, F.lit(re.escape(sep)))


def note_field(text: Column, from_end: int, sep: str = "_") -> Column:
    """Field ``from_end`` counted from the end (1 is the last); ``''`` if absent."""
    return F.split_part(text, F.lit(sep), F.lit(-from_end))


def to_whole_number(text: Column) -> Column:
    """Text read as a decimal number, rounded half away from zero to an integer.

    Surrounding white space is ignored; anything that is not a number gives NULL.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return trimmed.try_cast("decimal(38,0)")
