"""SQL fragments shared by the reference SQL statements (DuckDB dialect)."""

from __future__ import annotations


def fold_sql(col: str) -> str:
    """Lower case without accents; ß, æ, œ, ø, ł become ss, ae, oe, o, l."""
    out = f"lower({col})"
    for a, b in (("ß", "ss"), ("æ", "ae"), ("œ", "oe"), ("ø", "o"), ("ł", "l")):
        out = f"replace({out}, '{a}', '{b}')"
    return f"strip_accents({out})"


def cents_text_sql(col: str) -> str:
    """Cents as 'D.CC'."""
    return f"(({col}) // 100)::varchar || '.' || lpad((({col}) % 100)::varchar, 2, '0')"
