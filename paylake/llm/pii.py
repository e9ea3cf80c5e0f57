r"""Finding personal data with patterns, checksums and context.

Regular expressions propose spans.  Validators confirm them: the parts of an IP
address, the Luhn digit of a payment card, the remainder modulo 97 of a bank
account number.  Words shortly before a span raise its score; a kind without a
checksum of its own is only reported with such a word.

Everything is built from Spark's own functions.  Positions come from cutting the
text at the matches and adding up the lengths of the pieces.  A pattern starts
only at the beginning of a run of its characters (or where the last match ended,
``\G``), and its repetitions give nothing back, so long runs cost no more than
short ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 48
# As many matches of one kind that hangs on context as fit into that many characters.
EARLIER_MATCHES = 4
THRESHOLD = 0.5
CONTEXT_BONUS = 0.3


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    needs: a text that every match holds, to pass over most documents.
    valid: Spark condition on the match m.  score: without context words.
    part: Spark expression for what counts of the match m, from its start; null if nothing does.
    """

    name: str
    pattern: str
    needs: str
    valid: str
    score: float
    context: str
    part: str = "m"


_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_DIGITS = "regexp_replace(m, '[^0-9]', '')"
_LUHN = (f"aggregate(transform(split(reverse({_DIGITS}), ''), (d, i) -> int(d) * (1 + i % 2)), 0, "
         "(a, v) -> a + v - if(v > 9, 9, 0)) % 10 = 0")
# An account number is read with its first four characters last and A to Z as 10 to 35.
_MOD_97 = ("aggregate(split(concat(substring(replace(p, ' ', ''), 5), substring(p, 1, 4)), ''), 0, "
           "(a, c) -> if(c between '0' and '9', a * 10 + ascii(c) - 48, a * 100 + ascii(c) - 55) % 97) = 1")
# Capital words after an account number look like more of it, so the longest part that passes counts.
_ACCOUNT = ("get(filter(transform(sequence(length(m), 12, -1), n -> left(m, n)), "
            f"p -> (length(p) = length(m) or substring(m, length(p) + 1, 1) = ' ') and {_MOD_97}), 0)")

# The first four are reported whatever their context.
BASE_KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "true", 0.7,
         "e-?mail|contact|write|reach"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", rf"m rlike r'^{_BYTE}(?:\.{_BYTE}){{3}}$'", 0.6,
         "ip|address|host|server|login|client"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", f"length({_DIGITS}) between 14 and 19 and {_LUHN}", 0.7,
         "card|credit|debit|visa|mastercard|payment|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", f"length({_DIGITS}) between 10 and 15", 0.6,
         "phone|tel|mobile|cell|call|fax|whatsapp"),
)
EXTRA_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "",
         "m is not null", 0.7, "iban|account|bank|transfer|konto|compte|cuenta", _ACCOUNT),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", "true", 0.3,
         "ssn|social security|tax id|national id"),
)


def _matches(kind: Kind) -> Column:
    found = F.regexp_extract_all("text", F.lit(kind.pattern), 0)
    return F.when(F.contains("text", F.lit(kind.needs)), found) if kind.needs else found


def _spans(kind: Kind, rank: int) -> Column:
    """Valid spans of one kind as (start, kind, end, score), from its matches and the pieces between them."""
    ends = (f"aggregate(sequence(0, size(m_{kind.name}) - 1), cast(array() as array<int>), (a, i) -> array_append(a, "
            f"coalesce(element_at(a, -1), 0) + length(p_{kind.name}[i]) + length(m_{kind.name}[i])))"
            ).replace("element_at(a, -1)", "get(a, size(a) - 1)")
    before = (f"right(array_join(transform(sequence(greatest(i - {EARLIER_MATCHES}, 0), i), j -> "
              f"concat(c_{kind.name}[j], if(j < i, m_{kind.name}[j], ''))), ''), {CONTEXT_CHARS})")
    context = rf"lower({before}) rlike r'\b(?:{kind.context})\b'"
    start, part = f"e - length(m_{kind.name}[i])", f"m_{kind.name}[i]"
    if kind.part != "m":
        part = f"transform(m_{kind.name}, m -> {kind.part})[i]"
    spans = (f"transform({ends}, (e, i) -> named_struct('start', {start}, 'rank', {rank}, 'end', {start} + length({part}), "
             f"'kind', '{kind.name}', 'score', {kind.score}D + if({context}, {CONTEXT_BONUS}D, 0D), 'm', {part}))")
    valid = re.sub(r"\bm\b", "x.m", kind.valid)
    kept = f"filter({spans}, x -> x.score >= {THRESHOLD}D and {valid})"
    nothing = "cast(array() as array<struct<start: int, rank: int, end: int, kind: string, score: double, m: string>>)"
    return F.expr(f"if(size(m_{kind.name}) > 0, {kept}, {nothing})")


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of docs (doc_id, text).

    Returns the count of each base kind, base_sha256 (of the base spans as
    ``kind:start:end``, in code points with the end exclusive, by start and
    then kind), spans (all spans written likewise) and findings with their
    scores.  A null or empty text has no spans; repeated rows stay; an empty
    table gives an empty result.
    """
    kinds = BASE_KINDS + EXTRA_KINDS
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumns({f"m_{k.name}": _matches(k) for k in kinds})
    rows = rows.withColumns({f"p_{k.name}": F.when(F.size(f"m_{k.name}") > 0, F.split("text", k.pattern, -1))
                             for k in kinds})
    rows = rows.withColumns({f"c_{k.name}": F.transform(f"p_{k.name}", lambda p: F.right(p, F.lit(CONTEXT_CHARS)))
                             for k in kinds})
    rows = rows.select("doc_id", *(_spans(k, i).alias(k.name) for i, k in enumerate(kinds)))
    rows = rows.withColumns({"base": F.array_sort(F.concat(*(k.name for k in BASE_KINDS))),
                             "findings": F.array_sort(F.concat(*(k.name for k in kinds)))})
    return rows.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *(F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS),
        F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("findings").alias("spans"),
        F.expr("transform(findings, x -> struct(x.kind, x.start, x.end, x.score))").alias("findings"))
