"""Text rules: white space, header labels, name folding, title groups, shards."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.split() treats as white space, as a Java
# regex class: \t-\r, \x1c-\x20, \x85, \xa0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.  Java's \s alone is ASCII-only.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# Filler words dropped from job titles before grouping.
TITLE_STOP_WORDS = ("of", "and", "the", "for", "to", "in")

# Letters whose accent-free form is not a single base letter.
SPECIAL_FOLDS = (("ß", "ss"), ("æ", "ae"), ("œ", "oe"), ("ø", "o"), ("ł", "l"),
                 ("đ", "d"), ("ħ", "h"), ("ŧ", "t"), ("ı", "i"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Trim and collapse Unicode white space runs to one space; null becomes ''."""
    c = _col(c)
    return F.coalesce(F.trim(F.regexp_replace(c, WHITESPACE_RUN, " ")), F.lit(""))


def is_blank(c) -> Column:
    """True when the text is null or holds only white space."""
    c = _col(c)
    return c.isNull() | (F.regexp_replace(c, WHITESPACE_CLASS, "") == "")


def normalize_label(c) -> Column:
    """Normalize a header label or record key for alias matching.

    Removes surrounding white space and leading byte-order marks, turns '_'
    into a space, collapses white space and case-folds (lower case, with the
    sharp s folded to 'ss' as Python's casefold does).
    """
    c = _col(c)
    no_bom = F.regexp_replace(c, "^" + WHITESPACE_CLASS + "*\\uFEFF+", "")
    spaced = F.regexp_replace(no_bom, "_", " ")
    return F.replace(F.lower(F.trim(F.regexp_replace(spaced, WHITESPACE_RUN, " "))),
                     F.lit("ß"), F.lit("ss"))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """(accented, plain) letter strings for translate(), derived by rule.

    Every lower-case letter in the Latin-1 Supplement, Latin Extended-A/B and
    Latin Extended Additional blocks whose canonical decomposition starts with
    an ASCII letter maps to that letter.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]
    for lo, hi in ranges:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch.lower() != ch:
                continue
            base = unicodedata.normalize("NFD", ch)[0]
            if base != ch and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base.lower())
    return "".join(src), "".join(dst)


def fold_name(c) -> Column:
    """Lower-case and strip accents: the one rule for "same name".

    Letters lose diacritics; ß, æ, œ, ø and ł become ss, ae, oe, o and l;
    stray combining marks are dropped.
    """
    out = F.lower(_col(c))
    for a, b in SPECIAL_FOLDS:
        out = F.replace(out, F.lit(a), F.lit(b))
    src, dst = _accent_table()
    out = F.translate(out, src, dst)
    return F.regexp_replace(out, "[\\u0300-\\u036F]", "")


def title_key(c) -> Column:
    """Group key of a job title: folded words, filler dropped, plurals cut, sorted.

    'Director of Finance' and 'Finance, Director' give 'director finance';
    'Secretaries' gives 'secretary'; '' when no word remains.
    """
    words = F.split(fold_name(c), "[^a-z0-9]+")
    stop = F.array(*[F.lit(w) for w in TITLE_STOP_WORDS])
    kept = F.filter(words, lambda w: (w != "") & ~F.array_contains(stop, w))
    stemmed = F.transform(
        kept,
        lambda w: F.when(w.rlike(".ies$"), F.regexp_replace(w, "ies$", "y"))
        .when(w.rlike("[^s]s$"), F.regexp_replace(w, "s$", ""))
        .otherwise(w),
    )
    return F.array_join(F.array_sort(F.array_distinct(stemmed)), " ")


def shard_key(last_key) -> Column:
    """First two a-z letters of a folded surname, or '_' when there are none."""
    letters = F.regexp_replace(_col(last_key), "[^a-z]", "")
    return F.when(letters == "", F.lit("_")).otherwise(F.substring(letters, 1, 2))


def contains_literal(c, text: str) -> Column:
    """Case-insensitive 'contains' where every character of text is literal."""
    return F.contains(F.lower(_col(c)), F.lower(F.lit(text)))


def short_error(c, limit: int = 500) -> Column:
    """Error text for the ledger: white space collapsed, trimmed, cut to limit; null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.left(normalize_text(c), F.lit(limit)))


def display_name(first, last) -> Column:
    """'First Last' as shown to readers."""
    return F.concat_ws(" ", _col(first), _col(last))
