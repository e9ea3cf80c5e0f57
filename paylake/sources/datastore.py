"""Landed datastore pages: page checks, records, fingerprints, versions.

A datastore resource arrives as pages of at most ``page_limit`` records at
offsets 0, L, 2L, ...; a page shorter than L ends the list.  Pages are
judged on a lean projection (no payload), so the per-resource window moves
only a few numbers per page; payloads are parsed where they lie and
exploded only for resources that pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.identity import json_strings, lower_hex_escapes
from ..functions import sqlexpr as sql
from ..functions.text import WHITESPACE_CLASS
from ..operators.digest import ordered_sha256
from .csv_landing import FIELD_ALIASES, FIELDS

_EDGE_WS = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# JSON text is read with every string and number as a string that starts with
# "s" or "n".  So numbers keep their digits, and a string can't be mistaken for
# a number, an object or null.
_STRING_REST = r'[\s\S]*?(?<!\\)(?:\\\\)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![0-9.eE+-])"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PAGE_SCHEMA = "array<struct<ssuccess: boolean, sresult: struct<srecords: array<string>>>>"
_OPEN, _CLOSE = "\u0001", "\u0002"  # not allowed in JSON text


def _tagged(json_text: str) -> Column:
    """JSON text with its strings and numbers tagged."""
    out = F.regexp_replace(json_text, f'(")({_STRING_REST})|({_NUMBER})', f"$1{_OPEN}$2$3{_CLOSE}")
    for mark, text in ((f'"{_CLOSE}', '"'), (f'"{_OPEN}', '"s'), (_OPEN, '"n'), (_CLOSE, '"')):
        out = F.replace(out, F.lit(mark), F.lit(text))
    return out


def _untagged(element: Column) -> Column:
    """Compact JSON text of one tagged list element."""
    kind, rest = F.left(element, F.lit(1)), F.substring(element, 2, 2**31 - 1)
    return (F.when(element.isNull(), F.lit("null")).when(kind == "s", json_strings(rest)).when(kind == "n", rest)
            .otherwise(lower_hex_escapes(F.regexp_replace(element, f'"n([^"]*+)"|(")s({_STRING_REST})', "$1$2$3"))))


def _success(v: Column) -> Column:
    """True when the payload is an object whose success is literally JSON true."""
    return F.coalesce(F.to_json(F.try_variant_get(v, "$.success", "variant")) == "true", F.lit(False))


def _parsed_pages(api_pages: DataFrame) -> DataFrame:
    """Each page with bad_json, success and its tagged records (null unless a list).

    Thousands of pages fit in one row group, which one task reads.  Parsing them
    takes far longer than reading, so they are dealt out to many tasks first.
    """
    tasks = int(api_pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = api_pages.select("resource_id", "page_offset", "page_limit", "payload").repartition(
        tasks, "resource_id", "page_offset").select("resource_id", "page_offset", "page_limit",
                             F.concat(F.lit("["), _tagged("payload"), F.lit("]")).alias("text"))
    pages = pages.withColumn("page", F.from_json("text", _PAGE_SCHEMA, _STRICT))
    first = F.get("page", 0)
    records = first["sresult"]["srecords"]
    # A page of another form than expected is read again to tell it from broken JSON.
    values = F.when(first["ssuccess"].isNotNull() & records.isNotNull(), F.size("page")).otherwise(
        F.size(F.from_json("text", "array<string>", _STRICT)))
    return pages.select("resource_id", "page_offset", "page_limit",
                        (F.coalesce(values, F.lit(-1)) != 1).alias("bad_json"),
                        F.coalesce(first["ssuccess"], F.lit(False)).alias("success"), records.alias("records"))


def page_facts(api_pages: DataFrame) -> DataFrame:
    """One lean row per page: parse verdict, record count and a records digest."""
    return _parsed_pages(api_pages).select(
        "resource_id", "page_offset", "page_limit", "bad_json", "success",
        F.when(F.col("records").isNotNull(), F.size("records")).alias("n"),
        F.sha2(F.to_json("records"), 256).alias("digest"))


def api_page_checks(api_pages: DataFrame) -> DataFrame:
    """Per resource: ok, the first failing reason in page order, record count.

    Reasons: bad_json, not_success, no_records, too_long, repeated_page (a
    full page equal to the previous one), missing_page (offsets not 0, L,
    2L, ... up to the first short page, or no short page at all).  Pages
    after the first short page are ignored.  Also returns last_offset, the
    offset of the last page used.
    """
    facts = page_facts(api_pages)
    w = Window.partitionBy("resource_id").orderBy("page_offset")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    facts = facts.withColumns({
        "idx": F.row_number().over(w) - 1,
        "limit0": F.first("page_limit").over(whole),
        "prev_digest": F.lag("digest").over(w),
    })
    facts = facts.withColumn("short", F.col("n") < F.col("limit0"))
    facts = facts.withColumn("first_short", F.min(F.when(F.col("short"), F.col("idx"))).over(whole))
    reason = (F.when(F.col("bad_json"), F.lit("bad_json"))
              .when(~F.col("success"), F.lit("not_success"))
              .when(F.col("n").isNull(), F.lit("no_records"))
              .when(F.col("n") > F.col("page_limit"), F.lit("too_long"))
              .when((F.col("n") == F.col("limit0")) & F.col("digest").eqNullSafe(F.col("prev_digest")),
                    F.lit("repeated_page"))
              .when(F.col("page_offset") != F.col("idx") * F.col("limit0"), F.lit("missing_page")))
    used = F.col("first_short").isNull() | (F.col("idx") <= F.col("first_short"))
    agg = facts.groupBy("resource_id").agg(
        F.min(F.when(used & reason.isNotNull(), F.struct(F.col("idx"), reason.alias("r")))).alias("fail"),
        F.max(F.col("first_short").isNotNull()).alias("has_short"),
        F.sum(F.when(used, F.col("n"))).alias("records"),
        F.max(F.when(used, F.col("page_offset"))).alias("last_offset"))
    why = F.coalesce(F.col("fail.r"), F.when(~F.col("has_short"), F.lit("missing_page")))
    return agg.select("resource_id", why.isNull().alias("ok"), why.alias("reason"),
                      F.when(why.isNull(), F.col("records")).cast("bigint").alias("records"),
                      "last_offset")


def tagged_records(api_pages: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per record of every passing resource, in source order, with tagged strings and numbers.

    position = page offset + index in page: every used page before the last
    is full and sits at offset k*L, so the offset counts the records before
    it.
    """
    ok = checks.where(F.col("ok")).select("resource_id", "last_offset")
    pages = api_pages.join(ok, "resource_id").where(F.col("page_offset") <= F.col("last_offset"))
    # posexplode would have Spark drop empty pages before they are dealt out, and parse all of them there.
    exploded = _parsed_pages(pages).select("resource_id", "page_offset", F.posexplode_outer("records")).where(
        F.col("pos").isNotNull())
    return exploded.select("resource_id", (F.col("page_offset") + F.col("pos")).cast("bigint").alias("position"),
                           F.col("col").alias("tagged"))


def api_records(api_pages: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per record of every passing resource: its position and its compact JSON text.

    Keys keep their order and numbers their digits; strings are unescaped.
    """
    return tagged_records(api_pages, checks).select("resource_id", "position", _untagged(F.col("tagged")).alias("record"))


def content_fingerprints(api_pages: DataFrame, checks: DataFrame) -> DataFrame:
    """The SHA-256 of each passing resource's record list, and the number of records.

    The list is hashed as compact JSON text in UTF-8: records in order, object
    keys sorted, numbers as landed, and only those characters escaped that must
    be.  So any system that stores the hash of the same content stores the same
    hash.  Each record is hashed as it passes; no row or task holds a resource.
    """
    tagged = F.col("tagged")
    # what can't be sorted (a plain string, an object with a repeated key) counts as it is
    in_order = _untagged(F.coalesce(F.to_json(F.try_parse_json(tagged)), tagged))
    records = tagged_records(api_pages, checks).select("resource_id", "position", in_order.alias("fingerprint"))
    digests = ordered_sha256(records, ["resource_id"], [F.col("position")], "fingerprint", ",", "[", "]")
    return checks.where(F.col("ok")).select("resource_id", "records").join(digests, "resource_id", "left").select(
        "resource_id", F.coalesce("fingerprint", F.sha2(F.lit("[]"), 256)).alias("fingerprint"), "records")


def resource_versions(api_versions: DataFrame) -> DataFrame:
    """The change marker of each datastore resource from its metadata response."""
    parsed = api_versions.select("resource_id", F.try_parse_json("payload").alias("v"))
    result_type = F.schema_of_variant(F.try_variant_get(F.col("v"), "$.result", "variant"))
    ok = _success(F.col("v")) & F.coalesce(result_type.startswith("OBJECT"), F.lit(False))

    def marker(path: str) -> Column:
        value = F.try_variant_get(F.col("v"), path, "variant")
        text = F.regexp_replace(F.try_variant_get(F.col("v"), path, "string"), _EDGE_WS, "")
        return F.when((F.schema_of_variant(value) == "STRING") & (text != ""), text)

    version = F.when(ok, F.coalesce(marker("$.result.last_modified"), marker("$.result.metadata_modified")))
    return parsed.select("resource_id", ok.alias("ok"), version.alias("version"))


def api_raw_fields(records: DataFrame) -> DataFrame:
    """Raw typed field values of every tagged datastore record.

    Record keys are normalized like CSV labels (the last duplicate key
    wins); a field's value is its first alias whose value exists, is not
    JSON null and is not a blank string.  Per field the result has
    k_<field> (string, int, float, bool, container) and t_<field> (text),
    both null when absent; not_object marks records that are not objects.
    """
    fields = "case when startswith(tagged, '{') then from_json(tagged, 'map<string,string>') end"
    df = records.selectExpr("resource_id", "position", f"{fields} as m")
    df = df.selectExpr(
        "resource_id", "position", "m is null as not_object",
        f"transform(map_entries(m), x -> named_struct('k', {sql.normalize_label('substring(x.key, 2)')}, "
        "'v', x.value)) as e")
    options = {f: [f"o_{f}_{i}" for i in range(len(FIELD_ALIASES[f]))] for f in FIELDS}
    df = df.selectExpr("resource_id", "position", "not_object", *[
        f"try_element_at(filter(e, x -> x.k = {sql.lit(alias)}), -1).v as o_{f}_{i}"
        for f in FIELDS for i, alias in enumerate(FIELD_ALIASES[f])])

    def present(n: str) -> str:
        return f"case when not (startswith({n}, 's') and {sql.is_blank(f'substring({n}, 2)')}) then {n} end"

    df = df.selectExpr("resource_id", "position", "not_object", *[
        f"coalesce({', '.join(map(present, options[f]))}) as v_{f}" for f in FIELDS])
    out = []
    for f in FIELDS:
        v = f"v_{f}"
        out.append(f"""case when startswith({v}, 's') then 'string' when {v} rlike '^n-?[0-9]+$' then 'int'
            when startswith({v}, 'n') then 'float' when {v} in ('true', 'false') then 'bool'
            when {v} is not null then 'container' end as k_{f}""")
        out.append(f"case when left({v}, 1) in ('s', 'n') then substring({v}, 2) end as t_{f}")
    return df.selectExpr("resource_id", "position", "not_object", *out)
