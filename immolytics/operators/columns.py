"""Names for helper columns that can't clash with those of an input."""

from __future__ import annotations

from collections.abc import Iterable


def unused(taken: Iterable[str], *names: str) -> list[str]:
    """``names``, each with as many underscores in front as it takes to differ
    from all ``taken`` ones, whatever their letter case."""
    taken = {t.lower() for t in taken}
    found = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        found.append(name)
    return found
