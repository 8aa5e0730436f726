"""Documents that hold passages of a benchmark, found with a prefix-filtered set join.

An item's windows are all runs of ``window`` consecutive words (an item with fewer
words is one window). A document is contaminated where it holds a window word for
word. Windows and documents are compared as sets of short word shingles:

1. every document position whose shingle occurs in the benchmark is an occurrence;
2. a document can hold a window only if it holds all of its shingles, so one of them
   is a necessary prefix; ordered by rarity, the rarest one leaves the fewest pairs;
3. the prefix's place gives the window's place in the document, which must lie
   inside the text;
4. the window is confirmed if its other shingles stand at their places, too.

Only DataFrame expressions run here. The shingles of the benchmark are broadcast
when there are few enough of them; otherwise Spark shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfmetrics.session import materialize

SHINGLE_WORDS = 3
# At about 50 bytes each in memory, this bounds a broadcast to 50 MB.
BROADCAST_ROWS = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """Words of digits, letters a-z and characters beyond ASCII; A-Z count as a-z."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _shingles(words: Column, size: int) -> Column:
    """(place, hash) of each run of ``size`` words."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("place"), F.xxhash64(F.lit(size), *[F.get(words, i + k) for k in range(size)]).alias("shingle")))


def _small(side: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(side) if rows <= BROADCAST_ROWS else side


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``window_id, item_id, length, words`` of all windows of all items."""
    items = benchmark.select("item_id", text_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    windows = items.select("item_id", "words", length.alias("length"), starts.alias("start"))
    windows = windows.select("item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("words")).distinct()
    return windows.withColumn("window_id", F.sha2(F.concat_ws(" ", "words"), 256))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Every place where a document holds a window: ``doc_id, start, length, item_ids``.

    Places are counted in words. Only ``doc_id`` (unique, not null) and ``text`` of
    the documents and ``item_id`` and ``text`` of the benchmark are read. Null texts
    have no words; items without words match nothing; repeated items count under each
    of their ids. Empty tables give an empty result.
    """
    windows = materialize(benchmark_windows(benchmark, window), "benchmark_windows")
    size = F.least("length", F.lit(SHINGLE_WORDS))
    by_size = F.when(size == 1, _shingles(F.col("words"), 1)).when(size == 2, _shingles(F.col("words"), 2)).otherwise(_shingles(F.col("words"), 3))
    shingles = windows.dropDuplicates(["window_id"]).select("window_id", "length", F.inline(by_size))
    shingles = materialize(shingles, "benchmark_shingles")
    n_shingles = shingles.count()
    sizes = sorted({min(r["length"], SHINGLE_WORDS) for r in windows.select("length").distinct().collect()})  # as many as a window has words
    if not sizes:
        return documents.sparkSession.createDataFrame([], "doc_id bigint, start int, length int, item_ids array<bigint>")

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_words(F.col("text")).alias("words"))
    placed = texts.select("doc_id", F.inline(F.concat(*[_shingles(F.col("words"), k) for k in sizes])))
    known = shingles.select("shingle").distinct()
    found = materialize(placed.join(_small(known, n_shingles), "shingle"), "occurrences")

    rarity = found.groupBy("shingle").agg(F.count("*").alias("n"))
    prefixes = shingles.join(rarity, "shingle").groupBy("window_id", "length").agg(F.min(F.struct("n", "shingle", "place")).alias("rarest"))
    prefixes = prefixes.select("window_id", "length", F.col("rarest.shingle").alias("shingle"), F.col("rarest.place").alias("within"))
    candidates = found.join(_small(prefixes, n_shingles), "shingle").select("doc_id", "window_id", "length", (F.col("place") - F.col("within")).alias("start"))
    candidates = candidates.where("start >= 0")

    # Shingles side by side, and the last one, cover a window.
    last = F.greatest(F.col("length") - SHINGLE_WORDS, F.lit(0))
    covering = shingles.where((F.col("place") % SHINGLE_WORDS == 0) | (F.col("place") == last))
    needed = covering.groupBy("window_id").agg(F.count("*").alias("needed"), F.collect_list(F.struct("place", "shingle")).alias("parts"))
    parts = candidates.join(_small(needed, n_shingles), "window_id").select("doc_id", "window_id", "length", "start", "needed", F.inline("parts"))
    parts = parts.select("doc_id", "window_id", "length", "start", "needed", "shingle", (F.col("start") + F.col("place")).alias("place"))
    confirmed = parts.join(found, ["doc_id", "place", "shingle"]).groupBy("doc_id", "window_id", "length", "start").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
    items = windows.groupBy("window_id").agg(F.collect_set("item_id").alias("item_ids"))
    return confirmed.where("n = needed").join(_small(items, n_shingles), "window_id").select("doc_id", "start", "length", "item_ids")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row for each document: ``doc_id, n_words, n_hit, item_ids``.

    ``n_hit`` counts the words under any window found, ``item_ids`` lists the items
    in the order of their ids as strings. Documents without a hit have 0 and an empty
    list. For nulls and empty tables see :func:`benchmark_hits`.
    """
    hits = benchmark_hits(documents, benchmark, window)
    end = F.col("start") + F.col("length")
    before = F.max(end).over(Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(end - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    by_document = hits.select("doc_id", "item_ids", new.alias("new")).groupBy("doc_id").agg(F.sum("new").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
    in_order = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    counted = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.size(text_words(F.col("text"))).cast("bigint").alias("n_words"))
    return counted.join(by_document, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce(in_order, F.array().cast("array<string>")).alias("item_ids")
    )
