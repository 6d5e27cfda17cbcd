"""Jobs: one function per report or pipeline step, each taking ``(spark, root)``.

Beside the job modules sit ``<name>.sql`` files: the same results stated in
plain SQL over the landed tables (registered as views named ``bars``,
``bars_wide``, ``constituent_pages`` and ``factor_lines``), used by the tests
as an independent statement of what each job returns.  A ``{{name}}`` marker
inside one of them stands for the text of ``name.sql``.
"""

from __future__ import annotations

import re
from importlib import resources

_MARKER = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The SQL statement of a job, with ``{{name}}`` markers expanded."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return _MARKER.sub(lambda m: reference_sql(m.group(1)), text).strip().rstrip(";")


def reference_sql_names() -> list[str]:
    """Jobs that have a reference SQL statement."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
