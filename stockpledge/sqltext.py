"""DuckDB SQL kept beside the jobs it restates.

Some jobs carry a plain-SQL statement of what they compute (``<package>/sql/<name>.sql``),
used to cross-check the Spark plan on small tables. ``{as_of}`` in the text is
replaced by the evaluation date.
"""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def available() -> dict[str, Path]:
    """Every bundled statement by name."""
    return {p.stem: p for p in sorted(_ROOT.glob("*/sql/*.sql"))}


def load(name: str, as_of: _dt.date | str) -> str:
    """The statement ``name`` with ``{as_of}`` filled in (ISO date)."""
    text = available()[name].read_text()
    as_of = as_of.isoformat() if isinstance(as_of, _dt.date) else str(as_of)
    return text.replace("{as_of}", as_of)
