"""Packing of tokenised documents into few sequences of limited length.

Only documents longer than a sequence are cut: into whole sequences, with the
remainder as first piece. The pieces then form a bin-packing problem whose item
sizes are whole numbers up to the sequence length, so the number of pieces of
each length, at most ``capacity`` figures, describes it completely however many
documents there are. A linear grouping scheme solves it on these counts:

1. large lengths are sorted and split into groups of equal numbers of pieces, and
   rounded up to the longest of their group;
2. configurations of these few sizes are chosen, each as full as possible and used
   as often as the counts allow;
3. actual lengths take the places of the rounded ones, which leaves gaps;
4. small pieces go where they fit best, and open new sequences only at the end.

The solution is a short list of patterns. Spark numbers the pieces of each length
and every piece finds its place in the patterns from its number.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.tokenizing import encoder
from shelfmetrics.operators.ordered import running_totals
from shelfmetrics.session import materialize

# Lengths of at least this share of a sequence count as large.
LARGE_SHARE = 1 / 16
SIZE_GROUPS = 400

Pattern = tuple[int, tuple[int, ...]]  # how many sequences, and the lengths in each


def rounded_groups(counts: dict[int, int], groups: int) -> list[dict[int, int]]:
    """Lengths and counts, longest first, in groups of equal numbers of pieces."""
    share = max(1, -(-sum(counts.values()) // groups))
    out: list[dict[int, int]] = [{}]
    room = share
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append({})
                room = share
            taken = min(left, room)
            out[-1][length] = taken
            left, room = left - taken, room - taken
    return [g for g in out if g]


def fullest(sizes: dict[int, int], room: int) -> list[int]:
    """Sizes that fill ``room`` as far as possible, each at most as often as it occurs."""
    usable = [s for s in sorted(sizes, reverse=True) if s <= room]
    reachable, steps, limit = 1, [], (1 << (room + 1)) - 1
    for size in usable:
        for _ in range(min(sizes[size], room // size)):
            steps.append((size, reachable))
            reachable |= (reachable << size) & limit
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, []
    for size, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(size)
            total -= size
    return chosen


def configurations(sizes: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that use up all sizes; each ends the supply of one of them at least."""
    left, out = dict(sizes), []
    while left:
        largest = max(left)
        left[largest] -= 1
        others = fullest({s: n for s, n in left.items() if n}, capacity - largest)
        left[largest] += 1
        pattern = (largest, *sorted(others, reverse=True))
        times = min(left[s] // pattern.count(s) for s in set(pattern))
        out.append((times, pattern))
        for s in set(pattern):
            left[s] -= times * pattern.count(s)
            if not left[s]:
                del left[s]
    return out


def _substituted(patterns: list[Pattern], groups: dict[int, list[tuple[int, int]]]) -> list[Pattern]:
    """Replace rounded sizes by the group's actual lengths, in runs of equal ones."""
    out = []
    for times, sizes in patterns:
        while times:
            step, taken = times, []
            for size in set(sizes):
                length, n = groups[size][-1]
                k = sizes.count(size)
                if n >= k:
                    step = min(step, n // k)
                else:
                    step = 1
            for size in set(sizes):
                need = step * sizes.count(size)
                while need:
                    length, n = groups[size].pop()
                    used = min(n, need)
                    taken += [length] * (used // step)
                    need -= used
                    if n > used:
                        groups[size].append((length, n - used))
            out.append((step, tuple(taken)))
            times -= step
    return out


def packing_patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold every piece of ``counts`` (length to number) just once."""
    counts = {length: n for length, n in counts.items() if n}
    large = {length: n for length, n in counts.items() if length >= capacity * LARGE_SHARE}
    sizes: dict[int, int] = {}
    actual: dict[int, list[tuple[int, int]]] = {}
    for group in rounded_groups(large, SIZE_GROUPS) if large else []:
        size = max(group)
        sizes[size] = sizes.get(size, 0) + sum(group.values())
        actual.setdefault(size, []).extend(sorted(group.items()))
    patterns = _substituted(configurations(sizes, capacity), actual)

    # Sequences by the room they have left; small pieces take the least room that holds them.
    by_room: dict[int, list[Pattern]] = {}
    for times, lengths in patterns:
        by_room.setdefault(capacity - sum(lengths), []).append((times, lengths))
    rooms = sorted(by_room)
    for length in sorted((x for x in counts if x not in large), reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, left)
                times, lengths, room = left // each, (), capacity
            else:
                room = rooms[at]
                times, lengths = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[at]
                each = min(room // length, left)
                used = min(times, left // each)
                if used < times:
                    if room not in by_room:
                        bisect.insort(rooms, room)
                    by_room.setdefault(room, []).append((times - used, lengths))
                times = used
            left -= times * each
            room -= each * length
            if room not in by_room:
                bisect.insort(rooms, room)
            by_room.setdefault(room, []).append((times, lengths + (length,) * each))
    return [p for group in by_room.values() for p in group]


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece, from whole texts."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = tokenizer.encode(text.as_py() or "") + end
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))] if n > capacity else [(doc_id, 0, 0, n, zlib.crc32(ids))]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    source = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = source.mapInArrow(pieces, "doc_id bigint, piece bigint, start bigint, length bigint, ids_crc32 bigint")
    return found.withColumn("piece", F.col("piece").cast("int"))


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns one row for each piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``; a sequence is filled from 0
    without gaps. Reads ``doc_id`` (unique, not null) and ``text`` only. A null
    or empty text is a piece that holds the end id alone; an empty table gives
    an empty result.
    """
    pieces = materialize(token_pieces(documents, tokenizer_path, end_id, capacity), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # capacity rows at most
    numbered = running_totals(pieces, ["length"], [F.col("doc_id"), F.col("piece")], {})

    # For each length: runs of piece numbers, and how a run is dealt to sequences.
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    placed, sequence = dict.fromkeys(counts, 0), 0
    for times, lengths in packing_patterns(counts, capacity):
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            runs.setdefault(length, []).append((placed[length], sequence, each, offset))
            placed[length] += times * each
            offset += each * length
        sequence += times
    tables = {length: np.array(r, np.int64) for length, r in runs.items()}

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "_pos"))
            number = number - 1
            sequence_id, offset = np.zeros_like(length), np.zeros_like(length)
            for own in np.unique(length):
                rows, table = np.flatnonzero(length == own), tables[int(own)]
                run = table[np.searchsorted(table[:, 0], number[rows], "right") - 1]
                within, each = number[rows] - run[:, 0], run[:, 2]
                sequence_id[rows] = run[:, 1] + within // each
                offset[rows] = run[:, 3] + within % each * own
            yield pa.record_batch([*(batch[c] for c in names), pa.array(sequence_id), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return numbered.select(*names, "_pos").mapInArrow(places, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
