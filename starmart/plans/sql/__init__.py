"""SQL statements of what the jobs compute, for checking them with another engine.

``first_load_tables.sql`` states the warehouse a first load builds as common table
expressions over the source tables; every other file is one query's SELECT over
those names (or over the source tables directly).
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


TABLE_FILES = ("first_load_tables", "earlier_load_tables", "enriched_lines_template")
ENRICH = re.compile(r"\{enrich:(\w+):(\w+):(\w+)\}")


def _text(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def _expand(text: str) -> str:
    template = _text("enriched_lines_template")
    return ENRICH.sub(lambda m: template.format(name=m.group(1), orders=m.group(2), lines=m.group(3)), text)


def statement(name: str) -> str:
    """The full statement for ``name``: the first-load tables (plus the tables of an
    earlier and a later load when the query's first line asks for them), then its
    SELECT."""
    query = (HERE / f"{name}.sql").read_text()
    tables = [_text("first_load_tables")]
    if query.startswith("-- with: earlier_load_tables"):
        tables.append(_expand(_text("earlier_load_tables")))
    return "WITH " + ",\n".join(tables) + "\n" + _text(name)


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in TABLE_FILES)
