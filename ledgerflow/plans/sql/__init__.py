"""Reference SQL (DuckDB dialect) stating what some named queries return.

Each `<query>.sql` file here computes one query's result from the landed
tables, registered as views under their own names, by a route independent
of the DataFrame code; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def _compose(text: str, bodies: dict[str, str]) -> str:
    """Put the tables a query names on its `-- uses:` line in front of it
    as common table expressions, so each file states its own step only."""
    uses = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    if not uses:
        return text
    ctes = ",\n".join(f"{u} AS (\n{bodies[u]}\n)" for u in uses)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n)"


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every `.sql` file of this package."""
    raw = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            raw[f.name[:-4]] = f.read_text().strip().rstrip(";")
    return {name: _compose(text, raw) for name, text in raw.items()}
