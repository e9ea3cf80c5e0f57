"""Links to disclosure resources: ids from URLs, discovery in HTML pages, manifests."""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.catalog import url_path

# Yearly disclosure pages: the compendium of all sectors and the addendum.
_COMPENDIUM = r"/(\d{4})/all-sectors[^/]*/?$"
_ADDENDUM = r"/(\d{4})/addendum/?$"
# Default marker: a disclosure dataset link that ends in a resource id.
DISCLOSURE_RESOURCE_PATH = r"(?i)public-sector-salary-disclosure.*/resource/[^/]+$"


def url_resource_id(url: Column) -> Column:
    """The resource id that a URL names: its last path segment, or the one before a .csv file."""
    parts = F.split(F.regexp_replace(url_path(url), "/+$", ""), "/")
    last = F.element_at(parts, -1)
    before = F.when(F.size(parts) >= 2, F.element_at(parts, -2))
    raw_id = F.when(F.lower(last).endswith(".csv"), before).otherwise(last)
    return F.when((F.coalesce(raw_id, F.lit("")) != "") & (F.lower(raw_id) != "resource"), raw_id)


def resource_ids_from_urls(csv_files: DataFrame) -> DataFrame:
    """The resource id each file URL names, its kind, and whether it matches the landed id."""
    is_csv = F.lower(F.regexp_replace(url_path(F.col("source_url")), "/+$", "")).endswith(".csv")
    url_id = url_resource_id(F.col("source_url"))
    return csv_files.select(
        "resource_id", url_id.alias("url_id"),
        F.when(is_csv, F.lit("csv")).otherwise(F.lit("ckan")).alias("kind"),
        F.coalesce(url_id == F.col("resource_id"), F.lit(False)).alias("matches"))


def _join(base: str | None, href: str | None) -> str | None:
    """An absolute link, or null where there is none or it is malformed."""
    try:
        return None if href is None else urljoin(base or "", href.strip())
    except ValueError:
        return None


class _Anchors(HTMLParser):
    """The href of every anchor of a page, in page order."""

    def __init__(self, html: str):
        super().__init__()
        self.hrefs: list[str] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        href = dict(reversed(attrs)).get("href") if tag == "a" else None
        if href is not None:
            self.hrefs.append(href)


def resolve_link(base: Column, href: Column) -> Column:
    """Absolute link of href on a page at base."""
    return F.udf(_join, "string", useArrow=True)(base, href)


def page_links(html: str, url: str) -> Column:
    """All links of a page, resolved against its URL."""
    def links(text: str | None, base: str | None) -> list[str | None]:
        return [_join(base, href) for href in _Anchors(text or "").hrefs]

    return F.udf(links, "array<string>", useArrow=True)(html, url)


def discover_resources(pages: DataFrame, marker: str = DISCLOSURE_RESOURCE_PATH) -> DataFrame:
    """Disclosure links found in HTML pages, each kept once at its first occurrence.

    Links are unescaped, resolved against the page URL, stripped of query,
    fragment and trailing '/', and kept when their path matches marker.
    Yearly pages are classified as 'compendium' or 'addendum' with their
    year.  Raises ValueError when no link is kept.
    """
    hrefs = pages.select("page_id", F.posexplode(page_links("html", "url")))
    link = F.regexp_replace(F.regexp_replace("col", r"[?#].*$", ""), "/+$", "")
    found = hrefs.select("page_id", "pos", link.alias("link")).where(url_path(F.col("link")).rlike(marker))
    first = found.groupBy("link").agg(F.min(F.struct("page_id", "pos")).alias("f"))
    path = url_path(F.col("link"))
    kind = (F.when(path.rlike(_COMPENDIUM), F.lit("compendium"))
            .when(path.rlike(_ADDENDUM), F.lit("addendum")))
    year = (F.when(path.rlike(_COMPENDIUM), F.regexp_extract(path, _COMPENDIUM, 1))
            .when(path.rlike(_ADDENDUM), F.regexp_extract(path, _ADDENDUM, 1))).cast("int")
    out = first.select("link", F.col("f.page_id").alias("page_id"), kind.alias("kind"), year.alias("year"))
    if out.limit(1).count() == 0:
        raise ValueError("none of the pages links to a disclosure resource")
    return out


# Pages that stand for the yearly file named in the site's manifest.
_YEARLY_PAGE = r"^/public-sector-salary-disclosure/(\d{4})/(all-sectors-and-seconded-employees|addendum)/?$"
_RESOURCE_PAGE = r"(?i)^(?=.*public-sector-salary-disclosure).*/resource/[^/]+/?$"


def advertised_resources(landing_pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """Every disclosure resource a publisher's page advertises, directly or through its manifest.

    Returns site, page_id, pos (place on the page), origin, link, resource_id
    and the problem that makes the link unusable (null when there is none),
    for manifest files also the year and kind.
    """
    found = landing_pages.select("site", "page_id", F.posexplode(page_links("html", "url")).alias("pos", "link"))
    path = url_path(F.col("link"))
    yearly = path.rlike(_YEARLY_PAGE)
    found = found.where(yearly | path.rlike(_RESOURCE_PAGE)).withColumns({
        "year": F.when(yearly, F.regexp_extract(path, _YEARLY_PAGE, 1)),
        "kind": F.when(yearly, F.when(F.regexp_extract(path, _YEARLY_PAGE, 2) == "addendum", F.lit("Addendum"))
                       .otherwise(F.lit("Compendium")))})
    files = manifests.select(
        "site", "manifest_url", F.explode(F.from_json(
            "payload", "map<string,map<string,map<string,map<string,string>>>>")).alias("year", "kinds")).select(
        "site", "manifest_url", "year", F.explode("kinds").alias("kind", "langs")).select(
        "site", "manifest_url", "year", "kind", F.trim(F.col("langs")["en"]["csv"]).alias("file"))
    joined = found.join(files, ["site", "year", "kind"], "left")
    from_manifest = F.col("year").isNotNull()
    joined = joined.withColumn("target", F.when(from_manifest, resolve_link(F.col("manifest_url"), F.col("file")))
                               .otherwise(F.col("link")))
    is_file = F.col("target").rlike("(?i)^https?://") & F.lower(url_path(F.col("target"))).endswith(".csv")
    problem = (F.when(from_manifest & F.col("file").isNull(), F.lit("no file in the manifest"))
               .when(from_manifest & (F.col("file") == ""), F.lit("blank file in the manifest"))
               .when(from_manifest & ~F.coalesce(is_file, F.lit(False)), F.lit("manifest file is not a CSV download"))
               .when(url_resource_id(F.col("target")).isNull(), F.lit("link names no resource")))
    return joined.select("site", "page_id", "pos",
                         F.when(from_manifest, F.lit("manifest")).otherwise(F.lit("page")).alias("origin"),
                         F.col("target").alias("link"), url_resource_id(F.col("target")).alias("resource_id"),
                         problem.alias("problem"), F.col("year").cast("int").alias("year"), "kind")


def resolve_manifest(advertised: DataFrame) -> DataFrame:
    """The English CSV file of every yearly list that a site advertises, or why there is none."""
    lists = advertised.where("origin = 'manifest'").select("site", "year", "kind", "link", "problem").distinct()
    return lists.select("site", "year", "kind", F.when(F.col("problem").isNull(), F.col("link")).alias("csv_url"),
                        F.col("problem").isNull().alias("ok"), F.col("problem").alias("reason"))


def failed_sites(advertised: DataFrame) -> DataFrame:
    """Sites with an unusable link, and the first problem by page and place."""
    return advertised.where(F.col("problem").isNotNull()).groupBy("site").agg(
        F.min_by("problem", F.struct("page_id", "pos")).alias("reason"))


def resource_catalogue(advertised: DataFrame, landed: DataFrame) -> DataFrame:
    """Each advertised resource of the sites without a problem, once, and whether it has landed.

    Page links go before manifest files, then the first place counts.
    """
    good = advertised.join(failed_sites(advertised), "site", "left_anti")
    first = good.groupBy("resource_id").agg(F.min_by(F.struct("link", "origin"), F.struct(
        (F.col("origin") != "page").alias("later"), "page_id", "pos")).alias("f"))
    here = landed.select("resource_id").distinct().withColumn("landed", F.lit(True))
    return first.join(here, "resource_id", "left").select(
        "resource_id", "f.link", "f.origin", F.coalesce("landed", F.lit(False)).alias("landed"))


# Reference SQL (DuckDB) stating what resource_ids_from_urls returns.
RESOURCE_IDS_FROM_URLS_SQL = """
with p as (
  select resource_id,
         rtrim(regexp_replace(regexp_replace(source_url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*', ''), '[?#].*$', ''),
               '/') as path
  from csv_files),
s as (select resource_id, path, string_split(path, '/') as parts from p),
i as (
  select resource_id, path,
         case when lower(parts[-1]) like '%.csv' then (case when len(parts) >= 2 then parts[-2] end)
              else parts[-1] end as raw_id
  from s)
select resource_id,
       case when coalesce(raw_id, '') <> '' and lower(raw_id) <> 'resource' then raw_id end as url_id,
       case when lower(path) like '%.csv' then 'csv' else 'ckan' end as kind,
       coalesce(raw_id = resource_id and lower(raw_id) <> 'resource', false) as matches
from i
"""
