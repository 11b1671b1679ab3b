"""Inventory-commitment analytics on Spark.

A commitment asks for a quantity of a material to be stocked at a plant over a
date range, usually for one customer, with a sales forecast typed into a note.
This package judges commitments against sales orders (the commitment report),
lists commitments that cannot be judged fairly (the exception report), and
provides the supporting lookups, roll-ups, history, quality checks and
streaming jobs, all as DataFrame functions.
"""

from .policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
