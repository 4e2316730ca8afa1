"""SQL statements of what the jobs return, for checking them with another engine.

Each ``<job>.sql`` file beside this module states one job's result over the
input tables registered as views under their own names. Shared definitions
(typed rows, delay totals, the feature table) live in ``flight_views.sql``
and are prefixed to every statement as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = "flight_views.sql"


def oracle_queries() -> dict[str, str]:
    """Job name to a complete SQL statement."""
    shared = (_HERE / _SHARED).read_text().strip().rstrip(",")
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.name == _SHARED:
            continue
        body = path.read_text().strip().rstrip(";")
        out[path.stem] = f"WITH RECURSIVE {shared},\nresult AS (\n{body}\n)\nSELECT * FROM result"
    return out
