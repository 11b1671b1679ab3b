"""Source tables: declared schemas and readers."""

from .schemas import SOURCE_SCHEMAS
from .tables import (
    SchemaMismatch, Sources, conform, ingest_source_tables, load_program_sources, load_sources, read_table,
)

__all__ = [
    "SOURCE_SCHEMAS",
    "SchemaMismatch",
    "Sources",
    "conform",
    "ingest_source_tables",
    "load_program_sources",
    "load_sources",
    "read_table",
]
