"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``<name>.sql`` file states the result of the job of the same name over the
input tables registered as views under their own names. Shared building blocks
live in ``_*.sql`` files and are pulled in with ``{{block}}`` placeholders; the
digit class and number patterns are filled in from the same rules the jobs use.
"""

from __future__ import annotations

import functools
import re
import sys
from pathlib import Path

_HERE = Path(__file__).parent

# Unicode white space as stripped from shelves and headers (RE2 has no Unicode \s).
RE2_SPACE = r"[\t\n\v\f\r\x{1c}-\x{1f}\x{85}\pZ]"
RE2_NUMBER = r"[ \t\n\v\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\v\f\r]*"
RE2_NUMERIC_CODE = r"0*[0-9]+(\.0+)?"


@functools.lru_cache(maxsize=1)
def re2_digit_class() -> str:
    """Characters with a Unicode digit value, as an RE2 character class."""
    ranges: list[tuple[int, int]] = []
    for cp in range(sys.maxunicode + 1):
        if chr(cp).isdigit():
            if ranges and ranges[-1][1] == cp - 1:
                ranges[-1] = (ranges[-1][0], cp)
            else:
                ranges.append((cp, cp))
    return "[" + "".join(f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges) + "]"


def render(text: str) -> str:
    """Fill ``{{block}}`` placeholders and pattern names in a statement."""

    def block(match: re.Match) -> str:
        return render((_HERE / f"_{match.group(1)}.sql").read_text())

    text = re.sub(r"\{\{(\w+)\}\}", block, text)
    return (
        text.replace("<SPACE>", RE2_SPACE)
        .replace("<NUMBER>", RE2_NUMBER)
        .replace("<NUMERIC_CODE>", RE2_NUMERIC_CODE)
        .replace("<DIGIT>", re2_digit_class())
    )


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    """The reference SQL of one job, with blocks and patterns filled in."""
    return render((_HERE / f"{name}.sql").read_text())
