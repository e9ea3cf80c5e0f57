"""Read downloaded CSV files into the landing shape (csv_files, csv_rows).

Files of any size are read in splits, line by line.  A line break inside quotes
does not end a record: a line begins a record if an even number of quotes
stands before it in its file.  Quotes are counted within each split, and a
small table with one row per split carries the counts on to the next.

A file with undecodable bytes or broken quoting fails as a whole: it gets a
read_error and no rows.  Each line of a file with an open quote stays by itself,
so that nothing gathers the rest of the file.  The first line is the header,
even if it is blank; later blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.digest import ordered_sha256
from ..operators.joins import MAX_BROADCAST_IDS, broadcast_if_small
from ..session import checkpoint_dir, stored_once

# Files up to this size are hashed whole, longer ones line by line.
WHOLE_BYTES = 128 << 20
# A comma and the cell after it: quoted (with doubled quotes inside) or plain.
_CELL = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def _so_far(lines: DataFrame, amount: Column, name: str) -> DataFrame:
    """Add the sum of amount over all earlier lines of the file, and over the whole file (<name>_in_file)."""
    earlier = (Window.unboundedPreceding, -1)
    lines = lines.withColumn("__amount", amount.cast("long"))
    splits = lines.groupBy("path", "split").agg(F.sum("__amount").alias("__sum"))
    of_file = Window.partitionBy("path").orderBy("split").rowsBetween(*earlier)  # one row per split
    splits = splits.select("path", "split", F.coalesce(F.sum("__sum").over(of_file), F.lit(0)).alias("__before"),
                           F.sum("__sum").over(Window.partitionBy("path")).alias(f"{name}_in_file"))
    of_split = Window.partitionBy("path", "split").orderBy("place").rowsBetween(*earlier)
    within = F.coalesce(F.sum("__amount").over(of_split), F.lit(0))
    return lines.withColumn("__within", within).join(splits, ["path", "split"]).withColumn(
        name, F.col("__before") + F.col("__within")).drop("__amount", "__within", "__before")


def _unquote(cell: Column) -> Column:
    quoted = F.replace(F.substr(cell, F.lit(3), F.length(cell) - 3), F.lit('""'), F.lit('"'))
    return F.when(cell.startswith(',"'), quoted).otherwise(F.substr(cell, F.lit(2)))


def _records(lines: DataFrame) -> DataFrame:
    """(path, record, cells, problem) of every record; record 0 is the header, with null cells if it is blank."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = _so_far(lines.withColumn("quotes", quotes), F.col("quotes"), "quotes_before")
    lines = lines.withColumn("open", F.col("quotes_before_in_file") % 2 == 1)
    lines = lines.withColumn("starts", F.col("open") | (F.col("quotes_before") % 2 == 0))
    lines = _so_far(lines, F.col("starts"), "starts_before")
    number = F.col("starts_before") + F.col("starts").cast("long") - 1
    joined = lines.groupBy("path", number.alias("record")).agg(
        F.array_sort(F.collect_list(F.struct("split", "place", "value"))).alias("lines"),
        F.bool_or("open").alias("open"), F.bool_and(F.is_valid_utf8("value")).alias("valid"))
    text = F.concat(F.lit(","), F.regexp_replace(F.array_join(F.col("lines.value"), "\n"), "\r$", ""))
    texts = joined.withColumn("text", text).where("record = 0 or text != ','")
    cells = texts.withColumn("cells", F.regexp_extract_all("text", F.lit(_CELL), F.lit(0)))
    problem = (F.when(~F.col("valid"), F.lit("file is not valid UTF-8"))
               .when(F.col("open"), F.lit("a quote is never closed"))
               .when(F.array_join("cells", "") != F.col("text"), F.lit("text follows a closing quote")))
    return cells.select("path", "record", F.when(F.col("text") != ",", F.transform("cells", _unquote)).alias("cells"),
                        problem.alias("problem"))


def _long_file_digests(lines: DataFrame, files: DataFrame) -> DataFrame:
    """(path, content_sha256) of the given files, from their lines in order.

    Reading lines loses a byte-order mark and whether the last line is ended;
    the file's length tells both.
    """
    lines = lines.join(files.select("path", "byte_count"), "path")
    ends = lines.groupBy("path").agg(
        F.min(F.struct("split", "place")).alias("first"),
        (F.first("byte_count") - F.sum(F.octet_length("value") + 1)).alias("more"))
    text = F.col("value").cast("binary")
    marked = (F.struct("split", "place") == F.col("first")) & (F.col("more") > 0)
    pieces = lines.join(ends, "path").select(
        "path", "split", "place", F.when(marked, F.concat(F.unhex(F.lit("EFBBBF")), text)).otherwise(text).alias("piece"))
    last_break = ends.where("more in (0, 3)").select(
        "path", F.lit(2 ** 63 - 1).alias("split"), F.lit(0).cast("long").alias("place"), F.lit(b"").alias("piece"))
    return ordered_sha256(pieces.union(last_break), ["path"], [F.col("split"), F.col("place")], "piece", "\n").select(
        "path", F.col("piece").alias("content_sha256"))


def _resource_ids(files: DataFrame, root: str) -> DataFrame:
    """Name each file after its folder; after itself at the top, and after both where a folder holds several."""
    folder = F.regexp_replace("path", "/[^/]*$", "")
    name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"(?i)\.csv$", "")
    files = files.withColumns({"folder": folder, "name": name})
    alone = files.groupBy("folder").agg((F.count(F.lit(1)) == 1).alias("alone"))
    last = F.element_at(F.split("folder", "/"), -1)
    return files.join(alone, "folder").withColumn(
        "resource_id", F.when(F.col("folder").endswith(root.rstrip("/")), F.col("name"))
        .when(F.col("alone"), last).otherwise(F.concat_ws("/", last, "name"))).drop("folder", "name", "alone")


def read_csv_landing(spark: SparkSession, path: str, glob: str = "*.csv",
                     whole_bytes: int = WHOLE_BYTES) -> tuple[DataFrame, DataFrame]:
    """(files, rows) for every CSV file under path, as the landing tables hold them.

    files also has read_error; a file counts as fetched when it was last
    changed.  rows: resource_id, line_no (the record's place after the header),
    cells.  A byte-order mark is dropped, and a file without any bytes is left
    out.  Files and parsed records are stored in the shared folder.
    """
    checkpoint_dir(spark)

    def reader(kind: str):
        return spark.read.format(kind).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")

    lines = reader("text").option("lineSep", "\n").load(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), "value")
    records = stored_once(_records(lines), "csv-records")
    whole = reader("binaryFile").load(path)
    files = whole.select(F.col("_metadata.file_path").alias("path"), F.col("length").alias("byte_count"),
                         F.col("modificationTime").alias("fetched_at")).checkpoint()
    digests = whole.where(F.col("length") <= whole_bytes).select(
        F.col("_metadata.file_path").alias("path"), F.sha2("content", 256).alias("content_sha256"))
    long_files = files.where(F.col("byte_count") > whole_bytes)
    if not long_files.isEmpty():
        digests = digests.union(_long_file_digests(lines, long_files))
    of_file = records.groupBy("path").agg(F.min("problem").alias("read_error"),
                                          F.first(F.when(F.col("record") == 0, F.col("cells")), True).alias("header"))
    files = _resource_ids(files, path).join(digests, "path").join(of_file, "path", "left").checkpoint()
    readable = broadcast_if_small(files.where("read_error is null").select("path", "resource_id"), MAX_BROADCAST_IDS)
    rows = records.where("record > 0").join(readable, "path")
    unknown = F.lit(None).cast("string")
    return (files.select("resource_id", F.col("path").alias("source_url"), unknown.alias("year_label"),
                         F.lit(200).alias("http_status"), unknown.alias("etag"), unknown.alias("last_modified"),
                         "content_sha256", "byte_count",
                         F.when(F.col("read_error").isNull(), F.col("header")).alias("header"), "fetched_at", "read_error"),
            rows.select("resource_id", F.col("record").alias("line_no"), "cells"))
