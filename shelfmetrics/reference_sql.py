"""Reference SQL statements shipped beside the operators.

Several operators carry a plain-SQL statement of what they compute, written
for an embedded SQL engine over the same tables (registered under their
table names). The statements document each operator's semantics and let the
test suite check the Spark plans against an independent formulation.

A statement may use another one as a sub-query by writing ``@name@``; the
marker is replaced by that statement in parentheses. ``@name|t=u@`` does
the same with table ``t`` read from ``u`` instead (several as ``t=u,v=w``).
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_PACKAGES = ("shelfmetrics.operators", "shelfmetrics.plans", "shelfmetrics.streaming")
_MARKER = re.compile(r"@([a-z_0-9]+)(?:\|([a-z_0-9=,]+))?@")


@lru_cache(maxsize=None)
def _files() -> dict[str, str]:
    found: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def names() -> list[str]:
    return sorted(_files())


def statement(name: str) -> str:
    """The statement called ``name`` with its ``@other@`` markers expanded."""
    return expanded(_files()[name])


def expanded(text: str) -> str:
    """A statement's text with its ``@other@`` markers expanded."""

    def expand(m: re.Match[str]) -> str:
        inner = statement(m.group(1))
        for pair in (m.group(2) or "").split(","):
            if pair:
                table, source = pair.split("=")
                inner = re.sub(rf"\b{table}\b", source, inner)
        return "(" + inner + ")"

    return _MARKER.sub(expand, text)


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
