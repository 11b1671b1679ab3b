"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
work with ANSI mode on (no expression here can raise on bad input).
"""

from .dates import month_diff, month_diff_31sts, parse_yyyymmdd
from .numeric import div0, magnitude, negated, rounded_division, rounded_product, rounded_ratio, whole_division
from .notes import note_field, separator_count, to_whole_number

__all__ = [
    "div0",
    "magnitude",
    "month_diff",
    "month_diff_31sts",
    "negated",
    "note_field",
    "parse_yyyymmdd",
    "rounded_division",
    "rounded_product",
    "rounded_ratio",
    "separator_count",
    "to_whole_number",
    "whole_division",
]
