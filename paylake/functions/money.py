"""Exact money: text to integer cents, cents to text, exact averages.

Money is never a floating point value.  Source text is parsed digit by digit
and rounded half-up once, so every accepted salary has an exact cents value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import sqlexpr as sql

# Largest cents value a signed 64-bit column holds (2^63 - 1), as text.
MAX_CENTS_TEXT = "9223372036854775807"

# Full-width digits count as decimal digits in Python's Decimal syntax.
FULLWIDTH_DIGITS = "０１２３４５６７８９"

# sign, integer digits, fraction digits, fraction with no integer part ('.5'),
# exponent.  Underscores are removed before matching, as Decimal does.
NUMBER_PATTERN = r"^([+-]?)(?:([0-9]+)(?:\.([0-9]*))?|\.([0-9]+))(?:[eE]([+-]?[0-9]+))?$"

# Dollars and two-digit cents that surely fit a 64-bit column.
PLAIN_PATTERN = r"^[0-9]{1,16}\.[0-9]{2}$"

# Exponent of the last digit below which multiplying by 100 underflows the
# default decimal context (Emin - precision + 1) and is no longer exact.
TINY_EXPONENT = -1000026

SALARY_OK = "ok"
SALARY_BAD = "bad_salary"
SALARY_TOO_LARGE = "salary_too_large"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_parsed_cents(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add out_col = struct<status string, cents bigint> parsed from text_col.

    The text is white-space normalized, '$' and ',' are removed, and the rest
    must be a finite decimal number (sign, digits, optional fraction and
    exponent; underscores ignored, full-width digits read as digits).
    status is 'ok', 'bad_salary' (not a number, not finite, negative, or an
    exponent too small to stay exact) or 'salary_too_large' (above
    92233720368547758.07).  cents = value x 100 rounded half-up, decided by
    the first dropped digit alone.  The work is split into a few projections
    so every intermediate value is computed once per row.  Plain amounts
    ('123456.78') are read at once and skip the general steps, which then see null.
    """
    pat = sql.lit(NUMBER_PATTERN)
    cleaned = f"replace(replace({sql.normalize_text('`' + text_col + '`')}, '$', ''), ',', '')"
    stages = [
        [f"{cleaned} as __m_text"],
        [f"case when __m_text rlike {sql.lit(PLAIN_PATTERN)} then cast(replace(__m_text, '.', '') as bigint) end as __m_plain"],
        ["case when __m_plain is null then regexp_replace(translate(trim(__m_text), "
         f"{sql.lit(FULLWIDTH_DIGITS)}, '0123456789'), '_', '') end as __m_t"],
        [f"__m_t rlike {pat} as __m_ok", f"regexp_extract(__m_t, {pat}, 1) as __m_sign",
         f"regexp_extract(__m_t, {pat}, 2) as __m_int",
         f"concat(regexp_extract(__m_t, {pat}, 3), regexp_extract(__m_t, {pat}, 4)) as __m_frac",
         f"regexp_extract(__m_t, {pat}, 5) as __m_exp"],
        ["startswith(__m_exp, '-') as __m_neg", "regexp_replace(__m_exp, '^[+-]?0*', '') as __m_etext",
         "concat(__m_int, __m_frac) as __m_digits"],
        ["length(__m_etext) > 9 as __m_huge",
         "(case when length(__m_etext) > 9 or __m_etext = '' then 0 else cast(__m_etext as int) end)"
         " * (case when __m_neg then -1 else 1 end) as __m_e",
         "regexp_replace(__m_digits, '^0+', '') as __m_sig"],
        ["__m_sig = '' as __m_zero",
         # significant digits that stand left of the point once x100 is applied
         "length(__m_int) + __m_e + 2 - (length(__m_digits) - length(__m_sig)) as __m_len",
         "__m_e - length(__m_frac) + 2 as __m_last"],
        ["case when __m_len <= 0 then '0' else rpad(substring(__m_sig, 1, least(__m_len, 20)), "
         "least(__m_len, 20), '0') end as __m_head",
         "case when __m_len < 0 then __m_sig else substring(__m_sig, greatest(__m_len, 0) + 1) end as __m_drop"],
        [f"""case when __m_plain is not null then '{SALARY_OK}'
                  when not __m_ok then '{SALARY_BAD}'
                  when __m_sign = '-' and not __m_zero then '{SALARY_BAD}'
                  when not __m_zero and ((__m_huge and not __m_neg) or __m_len > 19
                       or (__m_len = 19 and (__m_head > '{MAX_CENTS_TEXT}'
                           or (__m_head = '{MAX_CENTS_TEXT}' and regexp_replace(__m_drop, '0', '') != ''))))
                       then '{SALARY_TOO_LARGE}'
                  when not __m_zero and ((__m_huge and __m_neg) or __m_last < {TINY_EXPONENT})
                       then '{SALARY_BAD}'
                  else '{SALARY_OK}' end as __m_status""",
         "case when __m_plain is not null then __m_plain when __m_zero then 0L else try_cast(__m_head as bigint) + case when __m_len >= 0 "
         "and coalesce(left(__m_drop, 1) >= '5', false) then 1L else 0L end end as __m_cents"],
    ]
    for exprs in stages:
        df = df.selectExpr("*", *exprs)
    df = df.selectExpr("*", f"named_struct('status', __m_status, 'cents', case when __m_status = "
                            f"'{SALARY_OK}' then __m_cents end) as `{out_col}`")
    return df.drop(*[c for c in df.columns if c.startswith("__m_")])


def _padded(c: Column) -> Column:
    # at least three digits, so the last two are the cents ('5' -> '005')
    s = c.cast("string")
    return F.when(F.length(s) < 3, F.lpad(s, 3, "0")).otherwise(s)


def _dollars_text(c: Column) -> Column:
    padded = _padded(c)
    return F.substring(padded, F.lit(1), F.length(padded) - 2)


def format_cents(cents) -> Column:
    """Non-negative cents as 'D.CC': whole dollars, '.', two-digit cents."""
    c = _col(cents)
    return F.when(c.isNotNull(), F.concat(_dollars_text(c), F.lit("."), F.right(_padded(c), F.lit(2))))


def format_grouped_dollars(cents) -> Column:
    """Non-negative cents as '1,234,567.89' (thousands grouped)."""
    c = _col(cents)
    grouped = F.format_number(_dollars_text(c).cast("decimal(20,0)"), 0)
    return F.when(c.isNotNull(), F.concat(grouped, F.lit("."), F.right(_padded(c), F.lit(2))))


def format_change(change_cents) -> Column:
    """Signed money change: '+$1,200.00', '−$5.00', '$0.00', or an em dash for null."""
    c = _col(change_cents)
    amount = F.concat(F.lit("$"), format_grouped_dollars(F.abs(c)))
    return (F.when(c.isNull(), F.lit("—"))
            .when(c > 0, F.concat(F.lit("+"), amount))
            .when(c < 0, F.concat(F.lit("−"), amount))
            .otherwise(F.lit("$0.00")))


def exact_sum(cents) -> Column:
    """Aggregate: sum of cents without overflow, as decimal(38,0)."""
    return F.sum(_col(cents).cast("decimal(38,0)"))


def average_cents(total: str, count: str) -> Column:
    """Exact average rounded half-up to a whole cent: (2*sum + n) div (2*n).

    total names an exact decimal(38,0) sum column and count a row count
    column; integral division keeps the computation exact.  Null for n = 0.
    """
    return F.expr(f"case when {count} > 0 then (2 * {total} + {count}) div (2 * {count}) end")
