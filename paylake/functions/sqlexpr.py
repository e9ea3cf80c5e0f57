"""The text rules as Spark SQL expression strings.

Wide per-row projections (validation, salary parsing, record field lookup)
are written as SQL text and applied with ``selectExpr``: the driver sends
one string per column instead of building every nested function call
separately, which keeps plan construction fast.  The rules are the same as
the Column functions in ``text``.
"""

from __future__ import annotations

from .text import WHITESPACE_CLASS, WHITESPACE_RUN

# The part of the white space class that holds the plain space, and the same without it.
_SPACE_RANGE, _NO_SPACE_RANGE = "\\x1C-\\x20", "\\x1C-\\x1F"


def lit(s: str) -> str:
    """A Spark SQL string literal holding exactly s."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_text(e: str) -> str:
    """Trim and collapse Unicode white space runs; null becomes ''.

    Most texts need no change, and finding that out costs less than rewriting them.
    """
    untidy = (f"startswith({e}, ' ') or endswith({e}, ' ') or contains({e}, '  ') "
              f"or {e} rlike {lit(WHITESPACE_CLASS.replace(_SPACE_RANGE, _NO_SPACE_RANGE))}")
    return f"coalesce(case when {untidy} then trim(regexp_replace({e}, {lit(WHITESPACE_RUN)}, ' ')) else {e} end, '')"


def is_blank(e: str) -> str:
    """Null, or only white space."""
    return f"({e} is null or not {e} rlike {lit('[^' + WHITESPACE_CLASS[1:])})"


def normalize_label(e: str) -> str:
    """Header label or record key for alias matching (see text.normalize_label)."""
    no_bom = f"regexp_replace({e}, {lit('^' + WHITESPACE_CLASS + '*' + chr(0xFEFF) + '+')}, '')"
    spaced = f"replace({no_bom}, '_', ' ')"
    return f"replace(lower(trim(regexp_replace({spaced}, {lit(WHITESPACE_RUN)}, ' '))), 'ß', 'ss')"
