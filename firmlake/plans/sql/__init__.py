"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name over
the raw tables registered as views under their table names.  The tests compare
the Spark jobs with these statements.  ``row_number() OVER ()`` over a view
numbers rows in file order, which is how "first in file order" is written.
A statement may embed another one as ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The statement of ``name``, with every ``{{other}}`` replaced by that statement."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: load(m.group(1)), text)


def load_all() -> dict[str, str]:
    return {n: load(n) for n in names()}
