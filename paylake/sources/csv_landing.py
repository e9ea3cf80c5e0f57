"""Landed CSV files: header checks, alias resolution and raw field values.

A file is one csv_files row (its header labels as published) plus its data
lines in csv_rows.  Labels drift between years, so every disclosure field
has aliases in preference order; a label matches after normalization (see
``normalize_label``).  Files are checked as a whole: one bad header or one
ragged line fails the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sqlexpr as sql

# Disclosure fields and the header labels that mean them, in preference order.
FIELD_ALIASES = {
    "first_name": ("first name",),
    "last_name": ("last name", "surname"),
    "job_title": ("job title", "position", "jobtitle"),
    "employer": ("employer",),
    "year": ("calendar year", "year"),
    "salary": ("salary paid", "salary"),
}
FIELDS = tuple(FIELD_ALIASES)
REQUIRED_FIELDS = ("first_name", "last_name", "employer", "year", "salary")


def _positions_sql(field: str) -> str:
    """0-based positions of labels that are aliases of field, in alias order."""
    parts = [f"filter(transform(labels, (x, i) -> case when x = {sql.lit(alias)} then i end), p -> p is not null)"
             for alias in FIELD_ALIASES[field]]
    return parts[0] if len(parts) == 1 else "concat(" + ", ".join(parts) + ")"


def header_positions(csv_files: DataFrame) -> DataFrame:
    """Per file with a header: its label count and one position array per field."""
    files = csv_files.where(F.col("header").isNotNull()).selectExpr(
        "resource_id", "size(header) as width", f"transform(header, x -> {sql.normalize_label('x')}) as labels")
    return files.selectExpr("resource_id", "width", "labels", *[f"{_positions_sql(f)} as {f}" for f in FIELDS])


def csv_header_map(csv_files: DataFrame) -> DataFrame:
    """(resource_id, field, positions) for every file with a header and every field."""
    pos = header_positions(csv_files)
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("array<int>").alias("positions"))
                        for f in FIELDS])
    return pos.select("resource_id", F.inline(entries))


def csv_file_checks(csv_files: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Whether each downloaded (HTTP 200) file is readable, else the first failing check.

    Row lengths are counted per (file, length) first, a partial aggregation
    that reduces the largest table to a handful of rows per file before the
    header join.
    """
    files = csv_files.where(F.col("http_status") == 200).select("resource_id", "header")
    pos = header_positions(files)
    lengths = csv_rows.groupBy("resource_id", F.size("cells").alias("n")).agg(
        F.count(F.lit(1)).alias("rows"))
    stats = lengths.join(pos.select("resource_id", "width"), "resource_id", "left").groupBy(
        "resource_id").agg(
        F.sum("rows").alias("data_rows"),
        F.sum(F.when(~F.col("n").eqNullSafe(F.col("width")), F.col("rows"))).alias("ragged"))
    per_file = (files.select("resource_id").join(pos, "resource_id", "left")
                .join(stats, "resource_id", "left")
                .withColumn("data_rows", F.coalesce("data_rows", F.lit(0)).cast("bigint"))
                .withColumn("ragged", F.coalesce("ragged", F.lit(0))))
    missing = F.col("labels").isNull()
    for f in REQUIRED_FIELDS:
        missing = missing | (F.size(F.col(f)) == 0)
    reason = (F.when(F.col("labels").isNotNull()
                     & (F.size(F.array_distinct("labels")) < F.size("labels")), F.lit("duplicate_label"))
              .when(missing, F.lit("missing_column"))
              .when(F.col("ragged") > 0, F.lit("ragged_row")))
    return per_file.select("resource_id", reason.isNull().alias("ok"), reason.alias("reason"),
                           "data_rows")


def csv_raw_fields(ok_files: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Raw field values of every line of the given files.

    ok_files has resource_id and one position array per field (from
    ``header_positions``).  A field's value is the first alias cell that is
    not blank: t_<field> is that text and k_<field> is 'string', both null
    when no alias holds a value.
    """
    joined = csv_rows.join(ok_files.select("resource_id", *FIELDS), "resource_id")
    # Nearly always the first alias holds a value; only without one are the others looked through.
    texts = joined.selectExpr("resource_id", "cast(line_no as bigint) as position", *[
        f"case when not {sql.is_blank(f'get(cells, get({f}, 0))')} then get(cells, get({f}, 0)) "
        f"else get(filter(transform({f}, p -> get(cells, p)), v -> not {sql.is_blank('v')}), 0) end as t_{f}"
        for f in FIELDS])
    cols = []
    for f in FIELDS:
        cols += [f"case when t_{f} is not null then 'string' end as k_{f}", f"t_{f}"]
    return texts.selectExpr("resource_id", "position", "false as not_object", *cols)


# Reference SQL (DuckDB) stating what csv_header_map and csv_file_checks return.
_WS_RE2 = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
           "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")
_ALIAS_ROWS = ", ".join(f"('{f}', '{a}', {i})" for f, aliases in FIELD_ALIASES.items() for i, a in enumerate(aliases))
_FIELD_ROWS = ", ".join(f"('{f}')" for f in FIELD_ALIASES)
_LABELS_SQL = f"""
with labels as (
  select resource_id, pos - 1 as pos,
         replace(lower(trim(regexp_replace(replace(regexp_replace(header[pos], '^{_WS_RE2}*\\x{{FEFF}}+', ''),
                 '_', ' '), '{_WS_RE2}+', ' ', 'g'))), 'ß', 'ss') as label
  from (select resource_id, header, unnest(range(1, len(header) + 1)) as pos
        from csv_files where header is not null)),
aliases(field, alias, rank) as (values {_ALIAS_ROWS}),
fields(field) as (values {_FIELD_ROWS}),
hits as (
  select l.resource_id, a.field, list(l.pos::int order by a.rank, l.pos) as positions
  from labels l join aliases a on a.alias = l.label group by l.resource_id, a.field),
headers as (select resource_id from csv_files where header is not null),
header_map as (
  select h.resource_id, f.field, coalesce(hits.positions, []::int[]) as positions
  from headers h cross join fields f left join hits on hits.resource_id = h.resource_id and hits.field = f.field)
"""

CSV_HEADER_MAP_SQL = _LABELS_SQL + "select resource_id, field, positions from header_map"

CSV_FILE_CHECKS_SQL = _LABELS_SQL + """
, dup as (select resource_id, count(*) > count(distinct label) as dup from labels group by resource_id),
missing as (
  select resource_id, bool_or(len(positions) = 0) as missing from header_map
  where field in ('first_name', 'last_name', 'employer', 'year', 'salary') group by resource_id),
rows as (
  select r.resource_id, count(*) as n, count(*) filter (where len(r.cells) <> len(f.header)) as ragged
  from csv_rows r join csv_files f using (resource_id) group by r.resource_id),
judged as (
  select f.resource_id,
         case when coalesce(d.dup, false) then 'duplicate_label'
              when f.header is null or coalesce(m.missing, true) then 'missing_column'
              when coalesce(r.ragged, 0) > 0 then 'ragged_row' end as reason,
         coalesce(r.n, 0) as data_rows
  from csv_files f left join dup d using (resource_id) left join missing m using (resource_id)
       left join rows r using (resource_id)
  where f.http_status = 200)
select resource_id, reason is null as ok, reason, data_rows from judged
"""
