"""Text quality as perplexity under n-gram models of trusted text.

A model of word n-grams (``word_model``) judges the choice and order of words. A model of
character n-grams judges spelling and layout, also of words that no trusted text has. A
document must pass both.

The character model is an interpolated modified Kneser-Ney model: each order discounts its counts
by one of three amounts and passes the freed probability on to the next lower order,
which counts in how many surroundings a character occurs rather than how often.

Nothing of the model is held in one place. N-gram counts, their contexts' totals and the
distinct n-grams of all documents are tables that Spark joins by n-gram, so they may grow
with the collection. Each group of documents asks once for each distinct n-gram that it
holds, however often that occurs, and gets back its probability.

Perplexity is comparable within a language only, so a document is kept when its
perplexities are at most a quantile of those of trusted documents in its language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.text_arrays import FIRST, KnownHashes, Texts, texts
from shelfmetrics.llm.word_model import Order, word_answers, word_perplexity
from shelfmetrics.session import materialize

ORDER = 4


def _grams(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first byte, end and hash of every run of ``ORDER`` characters."""
    starts = np.append(np.flatnonzero((part.data & 0xC0) != 0x80), len(part.data))
    row = np.repeat(np.arange(len(part.offsets) - 1), np.diff(np.searchsorted(starts[:-1], part.offsets)))
    whole = np.flatnonzero(row[: len(row) - ORDER + 1] == row[ORDER - 1 :]) if len(row) >= ORDER else np.zeros(0, np.int64)
    a, b = starts[whole], starts[whole + ORDER]
    return row[whole], a, b, FIRST.spans(FIRST.running(part.data), a, b)


def _distinct_grams(column: pa.Array | pa.ChunkedArray, counted: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The column's distinct n-grams, with their counts in the texts that ``counted`` marks."""
    hashes, grams, counts = np.zeros(0, np.uint64), [], np.zeros(0, np.int64)
    known = KnownHashes(hashes)
    for part in texts(column):
        row, a, b, found = _grams(part)
        number, counts_here = known.numbers(found), counted[part.first_row + row]
        counts += np.bincount(number[(number >= 0) & counts_here], minlength=len(counts))
        new = np.flatnonzero(number < 0)
        if len(new):
            own, first, which = np.unique(found[new], return_index=True, return_inverse=True)
            grams += [part.data[x:y].tobytes().decode() for x, y in zip(a[new[first]], b[new[first]], strict=True)]
            hashes = np.concatenate([hashes, own])
            counts = np.concatenate([counts, np.bincount(which[counts_here[new]], minlength=len(own))])
            known = KnownHashes(hashes)
    return grams, counts


def _part_grams(key: tuple[pa.Scalar, ...], table: pa.Table, trusted: pa.Table) -> pa.Table:
    counted = pc.is_in(table["doc_id"], value_set=trusted["doc_id"].combine_chunks()).to_numpy()
    grams, counts = _distinct_grams(table["text"], counted)
    rows = pa.table([pa.array(grams, pa.string()), pa.array(np.full(len(grams), key[0].as_py()), pa.int32()), pa.array(counts, pa.int64())], names=["gram", "part", "n"])
    return rows.sort_by("gram")  # in order, they compress better


def _scored(table: pa.Table, answers: pa.Table, orders: list[Order], floor: float) -> pa.Table:
    of_words = answers["gram"].is_null()
    n_words, perplexity = word_perplexity(table, answers.filter(of_words), orders, floor)
    answers = answers.filter(pc.invert(of_words))
    hashes, chance = [np.zeros(0, np.uint64)], answers["log_chance"].to_numpy()
    for part in texts(answers["gram"]):
        hashes.append(FIRST.spans(FIRST.running(part.data), part.offsets[:-1], part.offsets[1:]))
    known, sums, counts = KnownHashes(np.concatenate(hashes)), [], []
    for part in texts(table["text"]):
        row, _, _, found = _grams(part)
        sums.append(np.bincount(row, chance[known.numbers(found)] if len(row) else None, len(part.offsets) - 1))
        counts.append(np.bincount(row, minlength=len(part.offsets) - 1))
    n, total = (np.concatenate(x) if x else np.zeros(0) for x in (counts, sums))
    spelling = np.exp(-total / np.maximum(n, 1))
    columns = [pa.array(n_words), pa.array(perplexity, mask=n_words == 0), pa.array(spelling, mask=n == 0)]
    return pa.table([table["doc_id"], table["lang"], *columns], names=["doc_id", "lang", "n_grams", "perplexity", "spelling"])


def _order(counts: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Discounted shares of the n-grams of one order, and what each context passes on."""
    seen = counts.agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    ones, twos, threes, fours = (max(x, 1) for x in seen)  # tiny collections may lack some
    y = ones / (ones + 2 * twos)
    amounts = [min(max(d, 0.05), k - 0.05) for k, d in ((1, 1 - 2 * y * twos / ones), (2, 2 - 3 * y * threes / twos), (3, 3 - 4 * y * fours / threes))]
    discount = F.when(F.col("n") == 1, amounts[0]).when(F.col("n") == 2, amounts[1]).otherwise(amounts[2])
    context = F.substring("gram", 1, size - 1)
    rows = counts.select("gram", "n", context.alias("context"), discount.alias("discount"))
    contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("passed_on"))
    shares = rows.join(contexts, "context").select("gram", ((F.col("n") - F.col("discount")) / F.col("total")).alias("share"))
    return shares, contexts.select("context", "passed_on")


def gram_chances(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """``gram, log_chance``: of each n-gram asked for, its last character's probability after the others.

    ``counts`` has each n-gram of the trusted texts once (``gram``) with its number ``n``.
    """
    counts = materialize(counts, "gram_counts")
    orders = []
    for size in range(ORDER, 0, -1):
        orders.append((size, *_order(counts, size)))
        if size > 1:
            counts = materialize(counts.groupBy(F.substring("gram", 2, size - 1).alias("gram")).agg(F.count("*").alias("n")), "gram_counts")
    characters = counts.count() + 1  # one stands for all that trusted text lacks
    chance, out = F.lit(1.0 / characters), asked.select("gram")
    for size, shares, contexts in reversed(orders):
        own = F.substring("gram", ORDER - size + 1, size)
        out = out.withColumn("_own", own).withColumn("_context", F.substring("_own", 1, size - 1))
        out = out.join(shares.withColumnRenamed("gram", "_own"), "_own", "left").join(contexts.withColumnRenamed("context", "_context"), "_context", "left")
        # A context that trusted text lacks leaves the lower order as it is.
        out = out.select("gram", (F.coalesce("share", F.lit(0.0)) + F.coalesce("passed_on", F.lit(1.0)) * chance).alias("chance"))
        chance = F.col("chance")
    return out.select("gram", F.log("chance").alias("log_chance"))


def score_quality(documents: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99) -> DataFrame:
    """One row for each document: ``doc_id, lang, n_grams, perplexity, threshold, spelling, spelling_threshold, keep``.

    ``perplexity`` is that of the ``n_grams`` words, ``spelling`` that of the characters.

    ``trusted_ids`` lists the documents (``doc_id``) to learn from. Reads ``doc_id``,
    ``text`` and ``lang``; a null language is a language of its own. Texts
    without a word have no perplexity, those of fewer than four characters no spelling;
    neither are kept. Documents in a
    language without trusted ones are measured against all trusted documents; without
    any trusted document nothing is kept. An empty table gives an empty result.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "lang")
    part = F.pmod(F.hash("doc_id"), F.lit(ranges)).alias("part")
    dealt = source.select("*", part).repartition(ranges, "part")
    ids = trusted_ids.select(F.col("doc_id").cast("bigint").alias("doc_id")).where("doc_id IS NOT NULL").distinct().select("*", part)
    # One pass over the texts finds what to ask for and counts what trusted ones hold.
    grams = dealt.groupBy("part").cogroup(ids.groupBy("part")).applyInArrow(_part_grams, "gram string, part int, n bigint")
    grams = materialize(grams, "part_grams")
    counts = grams.where("n > 0").groupBy("gram").agg(F.sum("n").alias("n"))
    # Dealt by n-gram once, for what the model needs to answer and for whom.
    asked = grams.select("gram", "part").repartition(ranges, "gram")
    chances = gram_chances(counts, asked.groupBy("gram").agg(F.min("part").alias("first_part")))
    answers = asked.join(chances, "gram").select(F.col("part").alias("for_part"), "gram", "log_chance")
    of_words, orders, floor = word_answers(dealt, ids)
    answers = answers.unionByName(of_words, allowMissingColumns=True).groupBy("for_part")
    columns = "doc_id bigint, lang string, n_grams bigint, perplexity double, spelling double"
    scored = dealt.groupBy("part").cogroup(answers).applyInArrow(lambda table, found: _scored(table, found, orders, floor), columns)
    scored = materialize(scored, "perplexities")

    reference = scored.join(ids, "doc_id", "left_semi")
    limits = [F.percentile_approx(k, F.lit(quantile), F.lit(10_000)) for k in ("perplexity", "spelling")]
    by_language = reference.groupBy(F.col("lang").alias("_lang")).agg(limits[0].alias("own_limit"), limits[1].alias("own_spelling"))
    overall = reference.agg(limits[0].alias("any_limit"), limits[1].alias("any_spelling"))  # one row
    threshold, spelling_threshold = F.coalesce("own_limit", "any_limit"), F.coalesce("own_spelling", "any_spelling")
    joined = scored.join(by_language, F.col("lang").eqNullSafe(F.col("_lang")), "left").join(F.broadcast(overall))
    keep = F.coalesce((F.col("perplexity") <= threshold) & (F.col("spelling") <= spelling_threshold), F.lit(False))
    return joined.select("doc_id", "lang", "n_grams", "perplexity", threshold.alias("threshold"), "spelling", spelling_threshold.alias("spelling_threshold"), keep.alias("keep"))
