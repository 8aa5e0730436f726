"""A word n-gram model of trusted text: how likely is each document's choice and order of words?

The model is an interpolated modified Kneser-Ney model over runs of three words: each
order discounts its counts by one of three amounts and passes the freed probability on to
the next lower order, which counts after how many different words a word occurs rather
than how often. Words are runs of characters without white space, taken as written; in
scripts that put no spaces between words, each character is a word. Two marks stand
before the first word of a text, so every word is scored, also in a text of one word.

The n-grams of trusted texts and the distinct n-grams of all documents are tables that
Spark joins by n-gram, so they may grow with the collection. N-grams are known by 64-bit
hashes.

A trusted document is scored as if the model had not seen it: its own counts are taken off
first. Otherwise it would look far better than an equally good text that is new.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.text_arrays import FIRST, WHITE_SPACE, KnownHashes, Texts, texts, words
from shelfmetrics.session import materialize

ORDER = 3
WORDS = ("a", "b", "c")  # columns of an n-gram's words; shorter ones lack the first
START = np.uint64(0x9E3779B97F4A7C15)  # stands before a text's first word
_TURN = 21  # bits by which a word's hash is turned for each word after it


class Order(NamedTuple):
    """What holds for all n-grams of one length."""

    discounts: list[float]  # of counts 0, 1, 2 and more
    total: int
    freed: float


def _hash(grams: list[np.ndarray]) -> np.ndarray:
    """Hashes of n-grams, given the hashes of their first, second, ... words."""
    turned = [(w << np.uint64(k * _TURN)) | (w >> np.uint64(64 - k * _TURN)) if k else w for k, w in enumerate(reversed(grams))]
    return reduce(np.bitwise_xor, turned)


def _hash_column(names: tuple[str, ...]) -> Column:
    """The same as ``_hash``, of columns."""
    turned = [F.shiftleft(w, k * _TURN).bitwiseOR(F.shiftrightunsigned(w, 64 - k * _TURN)) if k else F.col(w) for k, w in enumerate(reversed(names))]
    return reduce(Column.bitwiseXOR, turned)


def _grams(part: Texts) -> tuple[np.ndarray, list[np.ndarray]]:
    """Text number of every word, and the hashes of the two words before it and its own."""
    found, data = words(part), part.data
    after = np.append(data[1:], np.uint8(0))
    # East Asian characters, and those of Thai, Lao, Burmese and Khmer; all take three bytes.
    alone = (data >= 0xE3) & (data <= 0xE9)
    alone |= (data == 0xE0) & (after >= 0xB8) & (after <= 0xBB)
    alone |= (data == 0xE1) & (((after >= 0x80) & (after <= 0x82)) | (after == 0x9E) | (after == 0x9F))
    cuts = np.flatnonzero(alone)
    cuts = np.union1d(cuts, cuts + 3)
    cuts = cuts[cuts < len(data)]
    cuts = np.setdiff1d(cuts[~WHITE_SPACE[data[cuts]]], found.starts)
    starts, ends = np.union1d(found.starts, cuts).astype(np.int64), np.union1d(found.ends, cuts).astype(np.int64)
    firsts = np.searchsorted(starts, part.offsets)
    grams = [FIRST.spans(FIRST.running(data), starts, ends)]
    begins = firsts[:-1][np.diff(firsts) > 0]
    for _ in range(ORDER - 1):
        before = np.append(START, grams[0])[:-1]
        before[begins] = START
        grams.insert(0, before)
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)), grams


def _trusted_grams(key: tuple[pa.Scalar, ...], table: pa.Table, trusted: pa.Table) -> pa.Table:
    """N-grams of trusted texts with their numbers; one may come in several rows."""
    out = [np.zeros((ORDER + 1, 0), np.int64)]
    for part in texts(table.filter(pc.is_in(table["doc_id"], value_set=trusted["doc_id"].combine_chunks()))["text"]):
        _, grams = _grams(part)
        _, first, n = np.unique(_hash(grams), return_index=True, return_counts=True)
        out.append(np.stack([*(w[first].view(np.int64) for w in grams), n]))
    return pa.table(list(np.concatenate(out, axis=1)), names=[*WORDS, "n"])


def _asked(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The distinct n-grams of all lengths in a group of texts."""
    found = [_hash([np.array([START])] * size) for size in range(1, ORDER)]
    for part in texts(table["text"]):
        _, grams = _grams(part)
        found += [np.unique(_hash(grams[k:])) for k in range(ORDER)]
    gram = np.unique(np.concatenate(found)).view(np.int64)
    return pa.table([pa.array(gram), pa.array(np.full(len(gram), key[0].as_py()), pa.int32())], names=["gram", "part"])


def _distinct(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places of the distinct pairs, and the number of each place's pair."""
    own = hashes ^ (row.astype(np.uint64) * START)
    _, first, which = np.unique(own, return_index=True, return_inverse=True)
    return first, which


def _log_chances(part: Texts, own: np.ndarray, known: KnownHashes, counts: np.ndarray, orders: list[Order], floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text and the sum of their log probabilities.

    ``counts`` has three rows, for the n-grams of ``known`` and a last one that stands for
    all others: how often each occurs, how often it is continued, and what its
    continuations pass on. ``own`` marks texts that are part of these counts.
    """
    row, grams = _grams(part)
    size = len(part.offsets) - 1
    n_words = np.bincount(row, minlength=size)
    first, which = _distinct(row, _hash(grams))
    times = np.bincount(which, minlength=len(first))
    text, grams, mine = row[first], [w[first] for w in grams], times * own[row[first]]
    rows, steps = text, []
    for order in orders:  # longest first
        discounts = np.array(order.discounts)
        n = counts[0][known.numbers(_hash(grams))]
        left = n - mine
        lost = discounts[np.minimum(n, 3).astype(int)] - discounts[np.minimum(left, 3).astype(int)]
        if len(grams) > 1:
            context = _hash(grams[:-1])
            _, group = _distinct(text, context)
            _, total, freed = counts[:, known.numbers(context)]
        else:
            group, total, freed = text, order.total, order.freed
        total = total - np.bincount(group, mine)[group]
        freed = np.maximum(freed - np.bincount(group, lost)[group], 0)
        share = left - discounts[np.minimum(left, 3).astype(int)]
        down = None
        if len(grams) > 1:  # an n-gram that only this text has no longer counts for its ending
            first, down = _distinct(text, _hash(grams[1:]))
            mine = np.bincount(down, (mine > 0) & (left == 0), len(first))
            text, grams = text[first], [w[first] for w in grams[1:]]
        steps.append((share, total, freed, down))
    chance = np.full(len(text), floor)
    for share, total, freed, down in reversed(steps):
        lower = chance if down is None else chance[down]
        # A context that trusted text lacks leaves the lower order as it is.
        chance = np.where(total > 0, (share + freed * lower) / np.maximum(total, 1), lower)
    return n_words, np.bincount(rows, times * np.log(chance), size)


def word_perplexity(table: pa.Table, answers: pa.Table, orders: list[Order], floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of words and perplexity of each text, given the rows of ``word_answers`` for the table's group."""
    is_id = answers["n"].is_null()
    trusted = pc.is_in(table["doc_id"], value_set=answers.filter(is_id)["words"].combine_chunks()).to_numpy()
    answers = answers.filter(pc.invert(is_id))
    known = KnownHashes(answers["words"].to_numpy().view(np.uint64))
    counts = np.stack([np.append(answers[k].to_numpy(), 0.0) for k in ("n", "continued", "freed")])
    found = [np.zeros((2, 0))]
    for part in texts(table["text"]):
        own = trusted[part.first_row : part.first_row + len(part.offsets) - 1]
        found.append(np.stack(_log_chances(part, own, known, counts, orders, floor)))
    n, total = np.concatenate(found, axis=1)
    return n.astype(np.int64), np.exp(-total / np.maximum(n, 1))


def _model(counts: DataFrame) -> tuple[DataFrame, list[Order], float]:
    """``gram, n, continued, freed`` of n-grams of all lengths, each length's totals, and the chance of an unknown word.

    ``counts`` has each run of three words of the trusted texts once, with its number ``n``.
    """
    counts, orders, pieces = materialize(counts, "gram_counts"), [], []
    for size in range(ORDER, 0, -1):
        names = WORDS[-size:]
        seen = counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)], F.count("*"), F.sum("n")).first()
        ones, twos, threes, fours = (max(x, 1) for x in seen[:4])  # tiny collections may lack some
        y = ones / (ones + 2 * twos)
        amounts = [min(max(d, 0.05), k - 0.05) for k, d in ((1, 1 - 2 * y * twos / ones), (2, 2 - 3 * y * threes / twos), (3, 3 - 4 * y * fours / threes))]
        freed = amounts[0] * seen[0] + amounts[1] * seen[1] + amounts[2] * (seen[4] - seen[0] - seen[1])
        orders.append(Order([0.0, *amounts], seen[5] or 0, freed))
        pieces.append(counts.select(_hash_column(names).alias("gram"), "n", F.lit(0).cast("bigint").alias("continued"), F.lit(0.0).alias("freed")))
        if size > 1:
            discount = F.when(F.col("n") == 1, amounts[0]).when(F.col("n") == 2, amounts[1]).otherwise(amounts[2])
            contexts = counts.groupBy(*names[:-1]).agg(F.sum("n").alias("continued"), F.sum(discount).alias("freed"))
            pieces.append(contexts.select(_hash_column(names[:-1]).alias("gram"), F.lit(0).cast("bigint").alias("n"), "continued", "freed"))
            counts = materialize(counts.groupBy(*names[1:]).agg(F.count("*").alias("n")), "gram_counts")
    model = reduce(DataFrame.union, pieces).groupBy("gram").agg(*[F.sum(k).alias(k) for k in ("n", "continued", "freed")])
    return model, orders, 1.0 / (seen[4] + 1)  # one stands for all words that trusted text lacks


def word_answers(dealt: DataFrame, ids: DataFrame) -> tuple[DataFrame, list[Order], float]:
    """What each group of documents (``part``) needs to score its words, and what all need.

    ``ids`` has ``doc_id`` and ``part`` of the trusted documents. Rows without a count
    ``n`` hold ids of the group's trusted documents in ``words``.
    """
    ranges = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grams = dealt.groupBy("part").cogroup(ids.groupBy("part")).applyInArrow(_trusted_grams, "a bigint, b bigint, c bigint, n bigint")
    model, orders, floor = _model(grams.groupBy(*WORDS).agg(F.sum("n").alias("n")))
    asked = dealt.groupBy("part").applyInArrow(_asked, "gram bigint, part int").repartition(ranges, "gram")
    answers = asked.join(model, "gram").select(F.col("part").alias("for_part"), F.col("gram").alias("words"), "n", "continued", "freed")
    marks = ids.select(F.col("part").alias("for_part"), F.col("doc_id").alias("words"))
    return answers.unionByName(marks, allowMissingColumns=True), orders, floor
