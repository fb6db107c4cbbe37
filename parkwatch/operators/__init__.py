"""DataFrame-in, DataFrame-out transformations. None of them collects data to the driver.

``sql/`` holds, for many queries, an independent statement of the same result in plain SQL
over the stored tables (DuckDB dialect), used to test the Spark jobs.
"""

from __future__ import annotations

import os
import re

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``, with ``{{fragment}}`` parts expanded."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql")) as f:
        text = f.read()

    def expand(m):
        with open(os.path.join(_SQL_DIR, f"_{m.group(1)}.sql")) as f:
            body = f.read()
        return "\n".join(line for line in body.splitlines() if not line.startswith("--"))

    return re.sub(r"\{\{(\w+)\}\}", expand, text)


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
