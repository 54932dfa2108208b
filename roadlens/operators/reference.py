"""Reference SQL of the queries, for checking the Spark jobs against an independent engine.

Each ``<name>.sql`` file beside the operators states what one query returns
in plain SQL over the stored tables (DuckDB dialect). Three files define shared
relations that others name: the hourly series, the classified upload lines and
the route baselines. :func:`reference_sql` puts the definition of each relation a
query needs in front of it, so every text returned is a complete query.
"""

from __future__ import annotations

import re
from importlib import resources

# In an order in which each may name those before it.
RELATIONS = ("hourly_series", "upload_classified", "route_baselines")

# Queries whose final result is, by design, that of another query: the upload
# stream ends with exactly the rows of the batch upload ingest, and a refreshed or
# streamed series table with the series built from all observations at once.
SAME_RESULT = {
    "stream_upload_ingest": "upload_ingest",
    "hourly_series_refresh": "hourly_series",
    "stream_hourly_series": "hourly_series",
}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _body(sql: str) -> str:
    lines = [line for line in sql.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The complete reference query for ``name``."""
    name = SAME_RESULT.get(name, name)
    body = _body(_text(name))
    needed, texts = [], body
    for relation in reversed(RELATIONS):
        if relation != name and re.search(rf"\b{relation}\b", texts):
            needed.insert(0, relation)
            texts += _body(_text(relation))
    if not needed:
        return body
    ctes = ",\n".join(f"{r} AS (\n{_body(_text(r))}\n)" for r in needed)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
