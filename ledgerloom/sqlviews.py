"""Reference SQL of the reports, for checking the DataFrame code.

Each ``.sql`` file beside an operator module states, in plain SQL over the raw
tables registered as views under their own names, what one or more reports
return.  A file holds named views, each introduced by ``-- view: name`` and
an optional ``-- uses: a, b`` line naming the views it reads.  ``statement``
turns one view and everything it uses into a single ``WITH`` query that
DuckDB (or another SQL engine) can run.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent
_VIEW = re.compile(r"^--\s*view:\s*(\w+)\s*$")
_USES = re.compile(r"^--\s*uses:\s*(.+)$")


def parse_views(text: str) -> dict[str, tuple[list[str], str]]:
    """{name: (uses, body)} of the views in one SQL file."""
    views: dict[str, tuple[list[str], str]] = {}
    name = None
    uses: list[str] = []
    body: list[str] = []

    def close():
        if name is not None:
            views[name] = (uses, "\n".join(body).strip().rstrip(";"))

    for line in text.splitlines():
        m = _VIEW.match(line)
        if m:
            close()
            name, uses, body = m.group(1), [], []
            continue
        if name is None:
            continue
        u = _USES.match(line)
        if u and not body:
            uses = [x.strip() for x in u.group(1).split(",") if x.strip()]
            continue
        body.append(line)
    close()
    return views


@lru_cache(maxsize=None)
def all_views(root: str = str(PACKAGE_DIR)) -> dict[str, tuple[tuple[str, ...], str]]:
    out: dict[str, tuple[tuple[str, ...], str]] = {}
    for path in sorted(Path(root).rglob("*.sql")):
        for name, (uses, body) in parse_views(path.read_text()).items():
            if name in out:
                raise ValueError(f"view {name} defined twice")
            out[name] = (tuple(uses), body)
    return out


def statement(name: str, views: dict[str, tuple[tuple[str, ...], str]] | None = None) -> str:
    """One self-contained query for view ``name``."""
    views = views or all_views()
    order: list[str] = []
    seen: set[str] = set()

    def visit(v: str, stack: tuple[str, ...]) -> None:
        if v in seen:
            return
        if v in stack:
            raise ValueError(f"views depend on each other: {' -> '.join(stack + (v,))}")
        for dep in views[v][0]:
            visit(dep, stack + (v,))
        seen.add(v)
        order.append(v)

    visit(name, ())
    ctes = [f"{v} as (\n{views[v][1]}\n)" for v in order]
    return "with " + ",\n".join(ctes) + f"\nselect * from {name}"


def view_names() -> list[str]:
    return sorted(all_views())
