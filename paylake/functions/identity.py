"""Content identity of a disclosure and canonical JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Version tag that starts every content-key array.
CONTENT_KEY_VERSION = "disclosure-v1"

# Spark escapes control characters with upper-case hex digits; JSON text here has
# lower-case ones (\u001b, not \u001B).  An escaped backslash before "u" is text.
_UPPER_HEX_ESCAPES = ("0B", "0E", "0F", "1A", "1B", "1C", "1D", "1E", "1F")
_BEFORE_ESCAPE = r"(?<!\\)((?:\\\\)*+\\u00)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_hex_escapes(json_text) -> Column:
    """Rewrite \\u00XX escapes of control characters with lower-case hex."""
    text = out = _col(json_text)
    for code in _UPPER_HEX_ESCAPES:
        out = F.regexp_replace(out, _BEFORE_ESCAPE + code, "$1" + code.lower())
    return F.when(F.contains(text, F.lit("\\u00")), out).otherwise(text)


def json_strings(*cols) -> Column:
    """Comma-joined JSON string literals of the columns: '"a","b"'.

    Non-ASCII characters stay unescaped; quotes, backslashes and control
    characters are escaped as in compact JSON.
    """
    arr = lower_hex_escapes(F.to_json(F.array(*[_col(c) for c in cols])))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def content_key(first, last, title, employer, year, cents) -> Column:
    """Lower-case hex SHA-256 of the disclosure's compact JSON array.

    The array is ["disclosure-v1", lower(first), lower(last), lower(title),
    lower(employer), year, cents]: rows that differ only in case share a key,
    any other change (one cent, a moved name boundary) makes a new key.
    """
    texts = json_strings(F.lower(_col(first)), F.lower(_col(last)),
                         F.lower(_col(title)), F.lower(_col(employer)))
    encoded = F.concat(F.lit(f'["{CONTENT_KEY_VERSION}",'), texts, F.lit(","),
                       _col(year).cast("string"), F.lit(","), _col(cents).cast("string"), F.lit("]"))
    return F.sha2(encoded, 256)


def content_key_sql(first: str, last: str, title: str, employer: str, year: str, cents: str) -> str:
    """content_key as a Spark SQL expression over the named columns."""
    arr = f"to_json(array(lower({first}), lower({last}), lower({title}), lower({employer})))"
    lowered = "__t"
    for code in _UPPER_HEX_ESCAPES:
        lowered = f"regexp_replace({lowered}, r'{_BEFORE_ESCAPE}{code}', '$1{code.lower()}')"
    arr = f"transform(array({arr}), __t -> if(contains(__t, r'\\u00'), {lowered}, __t))[0]"
    inner = f"substring(__j, 2, length(__j) - 2)"
    body = (f"concat('[\"{CONTENT_KEY_VERSION}\",', {inner}, ',', cast({year} as string), ',', "
            f"cast({cents} as string), ']')")
    # Texts without a character that JSON escapes, which is nearly all, are joined as they are.
    plain = (f"concat('[\"{CONTENT_KEY_VERSION}\",\"', lower({first}), '\",\"', lower({last}), '\",\"', lower({title}), '\",\"', "
             f"lower({employer}), '\",', cast({year} as string), ',', cast({cents} as string), ']')")
    escaped = f"concat({first}, {last}, {title}, {employer}) rlike r'[\\x00-\\x1F\"\\\\]'"
    return f"sha2(case when not {escaped} then {plain} else transform(array({arr}), __j -> {body})[0] end, 256)"
