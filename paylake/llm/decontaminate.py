"""Benchmark decontamination by template windows.

Numbers, units and names become typed placeholders, so that a question stays the
same after someone changed its figures or people.  Windows of five such words
are hashed and joined with those of the benchmark.  A document leaks a question
if it holds at least four fifths of the question's windows and if the values
behind the placeholders correspond: wherever the question repeats a value, the
document repeats its own value there.  Each place where the document may hold the
question is judged by itself, and so is the document as a whole, for a question
whose parts are scattered.  A part of a long question is a leak too, if it is an
unbroken run of MIN_RUN windows.

Windows of nothing but values are alike everywhere, so they do not count.  Items
of fewer than WINDOW words, or of nothing but values, are looked up word for word.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import checkpoint_dir
from .common import ROW_KEY, rows_of, text_key, with_row_key

WINDOW = 5
MIN_SHARE = 0.8
MIN_RUN = 9  # windows, so 13 words; texts that quote nothing hardly share three in a row
MAX_SHIFT = 8  # words that one copy of a question may gain or lose on its way
MAX_BROADCAST_WINDOWS = 2_000_000
MAX_BROADCAST_ROWS = 200_000
UNITS = ("mm|cm|m|km|in|ft|yd|mi|mg|g|kg|t|oz|lb|lbs|ml|l|gal|s|sec|min|h|hr|hrs|ms|kb|mb|gb|tb|w|kw|kwh|v|a|hz|khz|mhz|"
         "ghz|c|f|k|usd|eur|gbp|percent|meters?|metres?|kilometers?|kilometres?|miles?|feet|inches|grams?|kilograms?|"
         "pounds?|liters?|litres?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?")
# Placeholders are marked by private-use characters, which the word pattern keeps.
NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"
_MARKS = f"{NUMBER}{UNIT}{NAME}"


def canonical_words(text: Column) -> Column:
    """A text's words in lower case without punctuation; values carry a mark before them.

    A capitalised word within a sentence is a name.
    """
    out = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;] )(\p{Lu}\p{Ll}+)(?![\p{L}\p{N}])", f"{NAME}$1")
    out = F.regexp_replace(F.lower(out), rf"(\d++(?:[.,]\d++)*+)(?:( ?)({UNITS})(?![\p{{L}}\p{{N}}]))?",
                           f" {NUMBER}$1 {UNIT}$3 ")
    # A comma or point stays within a number; a unit's mark goes where there was none.
    out = F.regexp_replace(out, rf"(?:[^\p{{L}}\p{{N}}{_MARKS}.,]|[.,](?!\d)|{UNIT}(?= ))++", " ")
    return F.trim(out)


def _with_windows(df: DataFrame) -> DataFrame:
    """Add template (an array of words) and the hash of every window of WINDOW of them."""
    df = df.withColumn("canon", canonical_words(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    df = df.withColumn("template", F.split(F.regexp_replace("canon", rf"([{_MARKS}])\S*", "$1"), " "))
    window = ", ".join(f"get(template, i + {k})" for k in range(WINDOW))
    return df.withColumn("windows", F.expr(
        f"if(size(template) < {WINDOW}, cast(array() as array<bigint>), "
        f"transform(sequence(0, size(template) - {WINDOW}), i -> xxhash64({window})))"))


def _exact_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(ROW_KEY, item_id) where a document holds all words of an item in a row.

    Both have the column canon.  Whether a word is marked as a name doesn't count.
    """
    spoken = F.split(F.translate("canon", _MARKS, ""), " ")
    items = items.select("item_id", spoken.alias("words")).checkpoint()
    lengths = sorted(r[0] for r in items.select(F.size("words")).distinct().collect())  # of the benchmark's few such items
    if not lengths:
        return docs.select(*ROW_KEY, F.lit(None).cast("long").alias("item_id")).limit(0)
    asked = broadcast_if_small(items.select("item_id", F.xxhash64("words").alias("run")), MAX_BROADCAST_ROWS)
    runs = ", ".join(f"if(size(words) < {n}, cast(array() as array<bigint>), "
                     f"transform(sequence(1, size(words) - {n} + 1), i -> xxhash64(slice(words, i, {n}))))" for n in lengths)
    return (docs.select(*ROW_KEY, spoken.alias("words"))
            .select(*ROW_KEY, F.explode_outer(F.expr(f"array_distinct(concat({runs}))")).alias("run"))
            .join(asked, "run").select(*ROW_KEY, "item_id"))


def _copies(matched: DataFrame, pair: list[str]) -> DataFrame:
    """(copy, share, places) of each place where a document may hold an item, and of the whole document.

    matched has the item's windows (item_pos) and where they are in the
    document (doc_pos).  Those of one copy lie at almost the same distance.  A
    window found several times counts where most of its neighbours are.
    """
    shift = F.col("doc_pos") - F.col("item_pos")
    matched = matched.withColumn("shift", shift).withColumn("near", F.count(F.lit(1)).over(Window.partitionBy(*pair, "shift")))
    band = F.floor(F.col("shift") / MAX_SHIFT)
    return (matched.withColumn("copy", F.explode(F.array(band - 1, band, F.lit(None))))
            .groupBy(*pair, "n_windows", "copy", "item_pos")
            .agg(F.max_by("doc_pos", F.struct("near", "shift")).alias("doc_pos"))
            .groupBy(*pair, "n_windows", "copy").agg(F.collect_list(F.struct("item_pos", "doc_pos")).alias("places"))
            .select(*pair, F.col("copy").cast("string").alias("copy"), (F.size("places") / F.col("n_windows")).alias("share"), "places"))


def _runs(matched: DataFrame, pair: list[str], min_run: int) -> DataFrame:
    """(copy, share, places) of each unbroken run of at least min_run of an item's windows in a document."""
    matched = matched.withColumn("shift", F.col("doc_pos") - F.col("item_pos"))
    rank = F.dense_rank().over(Window.partitionBy(*pair, "shift").orderBy("item_pos"))
    return (matched.withColumn("run", F.col("item_pos") - rank).groupBy(*pair, "n_windows", "shift", "run")
            .agg(F.collect_set(F.struct("item_pos", "doc_pos")).alias("places")).where(F.size("places") >= min_run)
            .select(*pair, F.concat_ws(" ", "shift", "run").alias("copy"), (F.size("places") / F.col("n_windows")).alias("share"),
                    "places"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE, min_run: int = MIN_RUN) -> DataFrame:
    """Each document (doc_id, text) and benchmark item (item_id, text) that it leaks.

    share is the part of the item's windows that the document's best copy holds
    (less than min_share only for a run of min_run windows) and consistency the
    part of its values that correspond; both are 1 for items that are
    looked up word for word.  Null and empty texts match nothing.  Repeated rows give one result, as do
    repeated items; empty tables give an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    items = _with_windows(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropDuplicates())
    no_template = (F.size("template") < WINDOW) | F.expr(f"forall(template, w -> w rlike '^[{_MARKS}]')")
    exact = items.where(no_template & (F.col("canon") != "")).select("item_id", "canon")
    counted = F.expr(f"""filter(transform(windows, (w, i) -> struct(i as item_pos, w as window)),
        x -> exists(slice(template, x.item_pos + 1, {WINDOW}), w -> w not rlike '^[{_MARKS}]'))""")
    items = items.withColumn("counted", counted).select(
        "item_id", text_key("text").alias("item_text"), "canon", F.size("counted").alias("n_windows"),
        F.inline_outer("counted")).checkpoint()
    wanted = broadcast_if_small(items.select("window").distinct(), MAX_BROADCAST_WINDOWS)
    keyed = with_row_key(docs.select("doc_id", "text"), text_key("text"))
    split = _with_windows(keyed)
    hits = (split.select(*ROW_KEY, F.posexplode_outer("windows").alias("doc_pos", "window"))
            .join(wanted, "window", "left_semi").checkpoint())
    item, pair = ["item_id", "item_text"], [*ROW_KEY, "item_id", "item_text"]
    shares = (hits.select(*ROW_KEY, "window").distinct().join(items, "window").groupBy(*pair)
              .agg((F.count(F.lit(1)) / F.first("n_windows")).alias("share"), F.count(F.lit(1)).alias("n"))
              .where((F.col("share") >= min_share) | (F.col("n") >= min_run)))
    shares = shares.checkpoint()
    matched = hits.join(shares.select(*pair), ROW_KEY).join(items.drop("canon"), [*item, "window"])
    copies = _copies(matched, pair).where(F.col("share") >= min_share).union(_runs(matched, pair, min_run))
    # The values behind the placeholders; a copy without any has one null.
    found_in = broadcast_if_small(shares.select(*ROW_KEY).distinct(), MAX_BROADCAST_ROWS)
    texts = keyed.join(found_in, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
    texts = texts.select(*ROW_KEY, F.split(canonical_words(F.col("text")), " ").alias("doc_words"))
    asked = items.select(*item, F.split("canon", " ").alias("item_words")).dropDuplicates(item)
    copy = [*pair, "copy", "share"]
    values = copies.join(texts, ROW_KEY).join(asked, item).select(*copy, F.explode_outer(F.expr(
        f"filter(flatten(transform(places, p -> transform(sequence(0, {WINDOW - 1}), k -> struct("
        f"get(item_words, p.item_pos + k) as asked, get(doc_words, p.doc_pos + k) as found)))), "
        f"x -> x.asked rlike '^[{_MARKS}]')")).alias("value"))
    agree = (values.groupBy(*copy, "value").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*copy, "value.asked").agg(F.max("n").alias("most"), F.sum("n").alias("n"))
             .groupBy(*copy).agg((F.sum("most") / F.sum("n")).alias("consistency")))
    found = (agree.where(F.col("consistency") >= min_share)
             .groupBy(*pair).agg(F.max(F.struct("share", "consistency")).alias("best")).select(*pair, "best.*"))
    whole = _exact_leaks(split, exact).distinct().select(*ROW_KEY, "item_id", F.lit(1.0).alias("share"), F.lit(1.0).alias("consistency"))
    found = found.select(*whole.columns).union(whole)
    return found.select(
        F.when(F.col(ROW_KEY[0]) != -2**63, F.col(ROW_KEY[0])).alias("doc_id"), "item_id", "share", "consistency",
        F.col(ROW_KEY[1]).alias("text_hash"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """The documents that leak no benchmark item."""
    leaks = find_leaks(docs, benchmark, min_share).select("doc_id", "text_hash").distinct().checkpoint()
    return rows_of(docs, broadcast_if_small(leaks, MAX_BROADCAST_ROWS), "left_anti").drop(*ROW_KEY)
