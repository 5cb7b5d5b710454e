"""Reference SQL (DuckDB dialect) stating what several jobs return, used by the tests.

A file may name another with ``{other_name}``; ``reference_sql`` inlines it as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_REF = re.compile(r"\{([a-z0-9_]+)\}")


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return _REF.sub(lambda m: reference_sql(m.group(1)), text)
