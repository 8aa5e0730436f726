"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are equal)
that holds the period at least twice and that no neighbouring word extends. Broken
pages and degenerate generators leave such loops behind. Each text is searched whole:

1. *Where runs can be.* The first half of a run of ``m`` words comes again one period
   later, so every word of it lies in a passage of ``ceil(m / 2)`` words that its text
   holds more than once. Other words are in no run and need no further look.
2. *Lyndon lengths.* The grouping phase of Baier's suffix sorter, run on the words in one
   order and in the reverse order, gives the longest Lyndon word at every position.
3. *Extension.* Every run holds the longest Lyndon word of one of its positions, in one of
   the two orders, as one whole period. Each such word is extended to both sides for as
   long as words one period apart are equal.

The work is linear in the text but for sorting, and texts are worked on apart from each
other, so nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.text_arrays import FIRST, Texts, mixed, texts, words

RESULT = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word starting at each position; ``ranks`` counts from 0 without holes.

    Positions are grouped by rank, and groups are settled from the highest down. A
    position's longest Lyndon word ends where the next unsettled position begins. The
    unsettled position before a settled stretch takes it over: by how many members of the
    settled group it gained, it moves to a new group right above its old one.
    """
    n = len(ranks)
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    group = list(ranks)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    before, after = list(range(-1, n)), list(range(1, n + 2))
    lengths = [0] * n
    settled = len(members) - 1
    while settled >= 0:
        gained: dict[int, int] = defaultdict(int)
        for i in members[settled]:
            if group[i] != settled:
                continue
            left, right = before[i], after[i]
            lengths[i] = right - i
            before[right] = left
            if left >= 0:
                after[left] = right
                gained[left] += 1
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for i, times in gained.items():
            moved[-times, group[i]].append(i)
        for _, old in sorted(moved) if len(moved) > 1 else moved:
            own, new = moved[_, old], len(members)
            members.append(own)
            for i in own:
                group[i] = new
            below.append(old)
            above.append(above[old])
            if above[old] < len(below):
                below[above[old]] = new
            above[old] = new
        settled = below[settled]
    return lengths


def _agreement(one: np.ndarray, other: np.ndarray) -> int:
    """How many values two sequences have in common before the first difference."""
    n, at, step = min(len(one), len(other)), 0, 32
    while at < n:
        to = min(n, at + step)
        differ = one[at:to] != other[at:to]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = to, 4 * step
    return n


def runs_of(sequence: list, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` items, by start and period."""
    codes: dict = {}
    ranks = [codes.setdefault(item, len(codes)) for item in sequence]
    values, n, found = np.array(ranks), len(ranks), set()
    for order in (ranks, [len(codes) - 1 - rank for rank in ranks]):
        lengths = np.array(lyndon_lengths(order), np.int64)
        # A run goes on beyond the Lyndon word on one side at least.
        here = np.arange(n)
        follows = values[np.minimum(here + lengths, n - 1)] == values
        follows &= here + lengths < n
        leads = values[here - 1] == values[here + lengths - 1]
        leads[:1] = False
        reached: dict[int, int] = {}
        for i in np.flatnonzero(follows | leads).tolist():
            period = int(lengths[i])
            if i + period <= reached.get(period, 0):
                continue
            end = i + period + _agreement(values[i:], values[i + period :])
            start = i - _agreement(values[:i][::-1], values[: i + period][::-1])
            reached[period] = end
            if end - start >= max(least, 2 * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeated_stretches(part: Texts, firsts: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """(row, first word, end) of stretches covered by passages of ``size`` words that come again in their text."""
    n = len(starts)
    if n < size:
        return []
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    sums = FIRST.running(FIRST.spans(FIRST.running(part.data), starts, ends))
    at = np.flatnonzero(row[: n - size + 1] == row[size - 1 :])
    passage = mixed(FIRST.spans(sums, at, at + size) ^ mixed(row[at]))
    order = np.argsort(passage)
    same = passage[order[1:]] == passage[order[:-1]]
    again = at[np.union1d(order[1:][same], order[:-1][same])]
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + size, -1)
    covered = np.cumsum(change) > 0
    edge = np.flatnonzero((np.diff(covered, prepend=False)) | np.isin(np.arange(n + 1), firsts))
    return [(int(row[a]), int(a), int(b)) for a, b in zip(edge, edge[1:]) if covered[a]]


def _search(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch["text"]):
                starts, ends, firsts = words(part)
                rows = len(firsts) - 1
                own = [part.data[a:b].tobytes().split() for a, b in zip(part.offsets, part.offsets[1:])]
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(rows)]
                for row, a, b in _repeated_stretches(part, firsts, starts, ends, (least + 1) // 2):
                    if b - a >= least:
                        offset = a - int(firsts[row])
                        runs[row] += [(offset + s, n, p) for s, n, p in runs_of(own[row][offset : offset + b - a], least)]
                kept = []
                for mine, found in zip(own, runs):
                    if found:
                        stays = np.ones(len(mine), bool)
                        for start, length, period in found:
                            stays[start + period : start + length] = False
                        mine = [mine[i] for i in np.flatnonzero(stays)]
                    kept.append(b" ".join(mine).decode())
                figures = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
                offsets = np.cumsum([0, *map(len, runs)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(x) for x in figures.T.copy()], names=["start", "length", "period"]))
                columns = [batch["doc_id"].slice(part.first_row, rows), pa.array(np.diff(firsts)), lists, pa.array(kept, pa.string())]
                yield pa.record_batch(columns, names=["doc_id", "n_words", "runs", "text"])

    return search


def collapse_runs(documents: DataFrame, least_words: int = 12) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_words``, its ``runs`` and the ``text`` with one period of each left.

    Runs have at least ``least_words`` words and two periods, and are listed by start
    and period; ``start`` counts words from 0. A word is dropped when any run holds it
    after that run's first period. Words are separated by ASCII white space and joined by
    one space. Only ``doc_id`` (not null) and ``text`` are read, so further columns may
    have any name; repeated rows each give a row. A null or empty text has no words, no
    runs and an empty text. An empty table gives an empty result.
    """
    if least_words < 2:
        raise ValueError("a run has two words at least")
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_search(least_words), RESULT)


def run_digests(documents: DataFrame, least_words: int = 12) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the
    smallest period; without a run its columns are null.
    """
    found = collapse_runs(documents, least_words)

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    first = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), first.alias("longest"), F.transform("runs", line).alias("lines"), "text").select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
