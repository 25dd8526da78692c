"""DuckDB statements that say what the tick-table queries return.

Each ``<name>.sql`` beside this module is a plain SELECT over the tables
(``stock_prices``, ``watchlist``, ``feed_frames``, ``topic_records``) and may
read other statements as views: a first line ``-- uses: a, b`` names them,
and ``statement`` inlines them as common table expressions.  The test suite
runs these in DuckDB and compares the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _body(name: str) -> tuple[list[str], str]:
    text = (HERE / f"{name}.sql").read_text()
    uses: list[str] = []
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return uses, text.strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    uses, _ = _body(name)
    for u in uses:
        if u not in seen:
            _order(u, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """The self-contained SQL of ``name`` (its views inlined as CTEs)."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    body = _body(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"
