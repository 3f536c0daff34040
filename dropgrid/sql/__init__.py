"""Reference SQL for DuckDB, used to test the Spark jobs.

Each `<name>.sql` states, in plain SQL over views named after the base
tables, what the job of the same name returns at the default instant
2025-01-01 09:00:00. The SQL is written the naive way (one window over each
warehouse, correlated maxima over the disruptions), so it checks the
reductions and the two-phase numbering the Spark jobs use. A line
`@other@` stands for the text of `other.sql`, wrapped as a subquery.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The SQL text of `name`, with `@other@` references expanded."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return re.sub(r"@(\w+)@", lambda m: reference_sql(m.group(1)).strip().rstrip(";"), text)
