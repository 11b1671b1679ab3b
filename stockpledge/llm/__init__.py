"""Preparing text for training language models, as Spark jobs over whole tables.

``jobs`` has one function per job; each operator has its own module. Nothing
outside this subpackage imports it.
"""
