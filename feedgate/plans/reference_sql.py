"""DuckDB statements stating what some queries return, used as tests.

Each statement lives in its own ``.sql`` file next to the query's code and may
embed another one by its name in braces, as ``{lead_outcomes}``, the per-row classification.
"""

from __future__ import annotations

import re
from importlib import resources


PACKAGES = ("feedgate.plans", "feedgate.streaming")


def reference_sql(name: str) -> str:
    for pkg in PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            text = f.read_text()
            break
    else:
        raise KeyError(name)
    return re.sub(r"\{([a-z]\w+)\}", lambda m: reference_sql(m[1]), text)
