"""Removal of passages that an earlier document already holds, word for word.

A window of ``window`` words is a repeat when the same words also start
somewhere in a document with a smaller id; every word under such a window is
removed. Windows are judged on the texts as given.

Comparing all windows of a large collection would move several times its size,
so repeats are found from fixed blocks. Each document is cut into reference
blocks of half a window that do not overlap; any window holds at least one of
them whole. Every rolling window of half the size probes this index, and where
a probe meets a block of another document, the hit is extended: the full
windows around it are compared, and overlapping ones join to maximal repeats.

How the work is dealt out
-------------------------
Documents are grouped by a hash of their id, and probes travel as packed
arrays, one for each pair of a document group and a hash range. A group sends
each distinct hash once, so a passage that stands in a third of all documents
is no heavier than any other. The texts are shuffled once; the three passes
over them reuse that exchange.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.text_arrays import FIRST, SECOND, texts, words

_PACKED = "bucket int, part int, role int, packed binary"
_RESULT = "doc_id bigint, n_words bigint, n_removed bigint, text string"


class _Group:
    """Word hashes of one group of documents, in ascending order of id."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by("doc_id")
        self.ids = self.table["doc_id"].to_numpy()
        counts, sums = [np.zeros(1, np.int64)], []
        for part in texts(self.table["text"]):
            found = words(part)
            counts.append(np.diff(found.firsts))
            sums.append(tuple(h.spans(h.running(part.data), found.starts, found.ends) for h in (FIRST, SECOND)))
        self.firsts = np.cumsum(np.concatenate(counts))
        self.n = int(self.firsts[-1])
        self.row = np.repeat(np.arange(len(self.ids)), np.diff(self.firsts))
        self.place = np.arange(self.n) - np.repeat(self.firsts[:-1], np.diff(self.firsts))
        self.left = np.repeat(self.firsts[1:], np.diff(self.firsts)) - np.arange(self.n)
        self._sums = [h.running(np.concatenate([s[k] for s in sums] or [np.zeros(0, np.uint64)])) for k, h in enumerate((FIRST, SECOND))]

    def starts(self, size: int) -> np.ndarray:
        return np.flatnonzero(self.left >= size)

    def hashes(self, at: np.ndarray, size: int, second: bool = False) -> np.ndarray:
        hasher = SECOND if second else FIRST
        return hasher.spans(self._sums[second], at, at + size)


def _probe_keys(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash range, and 30 further bits that tell probes of one range apart."""
    return (hashes % np.uint64(buckets)).astype(np.int64), (hashes >> np.uint64(34)).astype(np.uint32)


def _by_bucket(part: int, role: int, bucket: np.ndarray, arrays: list[np.ndarray]) -> list[tuple]:
    """One packed row for each bucket; arrays are stored one after the other."""
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    arrays = [a[order] for a in arrays]
    return [(int(bucket[order[a]]), part, role, b"".join(x[a:b].tobytes() for x in arrays)) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _packed_table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [[], [], [], []]
    kinds = pa.int32(), pa.int32(), pa.int32(), pa.binary()
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["bucket", "part", "role", "packed"])


def _probes(half: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Each distinct rolling half window of a group, with two flags: whether several
    of the group's documents hold it, and whether it is a reference block."""

    def make(table: pa.Table) -> pa.Table:
        group = _Group(table)
        at = group.starts(half)
        if not len(at):
            return _packed_table([])
        bucket, key = _probe_keys(group.hashes(at, half), buckets)
        combined = (bucket.astype(np.uint64) << np.uint64(30)) | key
        order = np.argsort(combined, kind="stable")
        sorted_keys, row = combined[order], group.row[at[order]]
        edges = np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]))
        last = np.append(edges[1:], len(order)) - 1
        several = row[edges] != row[last]
        block = np.logical_or.reduceat(group.place[at[order]] % half == 0, edges)
        kept = sorted_keys[edges]
        packed = ((kept & np.uint64((1 << 30) - 1)).astype(np.uint32) << np.uint32(2)) | (several.astype(np.uint32) << np.uint32(1)) | block
        return _packed_table(_by_bucket(int(table["part"][0].as_py()), 0, (kept >> np.uint64(30)).astype(np.int64), [packed]))

    return make


def _met_blocks(table: pa.Table) -> pa.Table:
    """Of one hash range: the probes that meet a reference block of another document."""
    sent = [np.frombuffer(x, np.uint32) for x in table["packed"].to_pylist()]
    every = np.concatenate(sent)
    order = np.argsort(every, kind="stable")
    keys = every[order] >> np.uint32(2)
    edges = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    flags = np.bitwise_or.reduceat(every[order] & np.uint32(3), edges)
    senders = np.diff(np.append(edges, len(keys)))
    met = ((flags & 1) == 1) & ((senders > 1) | (flags >= 2))
    hit = np.zeros(len(every), bool)
    hit[order] = np.repeat(met, senders)
    rows, at = [], 0
    for bucket, part, x in zip(table["bucket"].to_pylist(), table["part"].to_pylist(), sent, strict=True):
        mine = x[hit[at : at + len(x)]] >> np.uint32(2)
        at += len(x)
        if len(mine):
            rows.append((bucket, part, 0, mine.tobytes()))
    return _packed_table(rows)


def _extended(group: _Group, answers: pa.Table, window: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the full windows that hold a met half window, with their two hashes."""
    half = window // 2
    none = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    met = [
        (np.uint64(b) << np.uint64(30)) | np.frombuffer(x, np.uint32).astype(np.uint64)
        for b, role, x in zip(answers["bucket"].to_pylist(), answers["role"].to_pylist(), answers["packed"].to_pylist(), strict=True)
        if role == 0
    ]
    at, full = group.starts(half), group.starts(window)
    if not met or not len(full):
        return none
    bucket, key = _probe_keys(group.hashes(at, half), buckets)
    hits = np.zeros(group.n + 1, np.int64)
    hits[at + 1] = np.isin((bucket.astype(np.uint64) << np.uint64(30)) | key, np.concatenate(met))
    upto = np.cumsum(hits)
    full = full[upto[full + window - half + 1] > upto[full]]
    return full, group.hashes(full, window), group.hashes(full, window, second=True)


def _distinct_windows(group: _Group, full: np.ndarray, first: np.ndarray, second: np.ndarray, buckets: int):
    """Order of the windows by hash, edges of equal ones, and their ranges' numbers."""
    bucket = (first % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((full, second, first, bucket))
    change = (np.diff(first[order], prepend=0) != 0) | (np.diff(second[order], prepend=0) != 0)
    if len(order):
        change[0] = True
    edges = np.flatnonzero(change)
    return order, edges, bucket[order[edges]]


def _candidates(window: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Distinct extended windows of a group with the first document that holds each."""

    def make(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _packed_table([])
        group = _Group(table)
        full, first, second = _extended(group, answers, window, buckets)
        order, edges, bucket = _distinct_windows(group, full, first, second, buckets)
        kept = order[edges]
        ids = group.ids[group.row[full[kept]]]
        return _packed_table(_by_bucket(int(table["part"][0].as_py()), 1, bucket, [first[kept], (second[kept] >> np.uint64(32)).astype(np.uint32), ids]))

    return make


def _earlier_elsewhere(table: pa.Table) -> pa.Table:
    """Of one hash range: for each window sent, whether another group has it in an earlier document."""
    sent = table["packed"].to_pylist()
    sizes = [len(x) // 20 for x in sent]
    first = np.concatenate([np.frombuffer(x, np.uint64, n) for x, n in zip(sent, sizes, strict=True)])
    check = np.concatenate([np.frombuffer(x, np.uint32, n, 8 * n) for x, n in zip(sent, sizes, strict=True)])
    ids = np.concatenate([np.frombuffer(x, np.int64, n, 12 * n) for x, n in zip(sent, sizes, strict=True)])
    order = np.lexsort((ids, check, first))
    change = (np.diff(first[order], prepend=0) != 0) | (np.diff(check[order], prepend=0) != 0)
    change[0] = True
    edges = np.flatnonzero(change)
    earliest = np.repeat(ids[order[edges]], np.diff(np.append(edges, len(order))))
    earlier = np.zeros(len(order), bool)
    earlier[order] = earliest < ids[order]
    rows, at = [], 0
    for bucket, part, n in zip(table["bucket"].to_pylist(), table["part"].to_pylist(), sizes, strict=True):
        rows.append((bucket, part, 1, np.packbits(earlier[at : at + n]).tobytes()))
        at += n
    return _packed_table(rows)


def _removed(window: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def make(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table)
        covered = np.zeros(group.n + 1, np.int64)
        full, first, second = _extended(group, answers, window, buckets) if answers.num_rows else (np.zeros(0, np.int64),) * 3
        if len(full):
            order, edges, bucket = _distinct_windows(group, full, first, second, buckets)
            earlier = np.zeros(len(edges), bool)
            sizes = np.diff(np.append(edges, len(order)))
            for b, role, x in zip(answers["bucket"].to_pylist(), answers["role"].to_pylist(), answers["packed"].to_pylist(), strict=True):
                if role == 1:
                    a, z = np.searchsorted(bucket, [b, b + 1])
                    earlier[a:z] = np.unpackbits(np.frombuffer(x, np.uint8), count=z - a)
            row = group.row[full[order]]
            repeat = np.repeat(earlier, sizes) | (row > np.repeat(row[edges], sizes))
            np.add.at(covered, full[order][repeat], 1)
            np.add.at(covered, full[order][repeat] + window, -1)
        gone = np.cumsum(covered[:-1]) > 0
        before = np.concatenate([[0], np.cumsum(gone)])
        removed = before[group.firsts[1:]] - before[group.firsts[:-1]]
        kept = []
        for k, text in enumerate(group.table["text"]):
            parts = (text.as_py() or "").encode().split()
            if removed[k]:
                stay = ~gone[group.firsts[k] : group.firsts[k + 1]]
                parts = [parts[i] for i in np.flatnonzero(stay)]
            kept.append(b" ".join(parts).decode())
        return pa.table([group.table["doc_id"], pa.array(np.diff(group.firsts)), pa.array(removed), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return make


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left.

    Words are separated by ASCII white space and joined by one space in the
    text left. Only ``doc_id`` (unique, not null) and ``text`` are read, so
    further columns may have any name. A null or empty text has no words and
    leaves an empty text; texts shorter than a window stay as they are; of
    equal documents the one with the smallest id stays whole; a passage that is
    repeated only inside its own document stays. An empty table gives an empty
    result. Windows are told apart by 96 hash bits.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = 4 * ranges
    dealt = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.pmod(F.hash("doc_id"), F.lit(groups)).alias("part")).repartition(ranges, "part")
    by_part = dealt.groupBy("part")
    met = by_part.applyInArrow(_probes(window // 2, ranges), _PACKED).groupBy("bucket").applyInArrow(_met_blocks, _PACKED)
    earlier = by_part.cogroup(met.groupBy("part")).applyInArrow(_candidates(window, ranges), _PACKED).groupBy("bucket").applyInArrow(_earlier_elsewhere, _PACKED)
    return by_part.cogroup(met.unionByName(earlier).groupBy("part")).applyInArrow(_removed(window, ranges), _RESULT)
