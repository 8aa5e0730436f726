"""Groups of near-duplicate documents: a chosen-path similarity join on word shingles.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; a group is everything that links connect. The
steps, none of which forms all pairs of a group:

1. *Sketches.* Each text gives its number of distinct shingles, a fingerprint of
   the set and minwise samples of it. Documents with equal sets are one class and
   go on as its first document.
2. *Chosen paths.* Each of several independent trees deals the documents to nodes
   by a minwise shingle. Nodes that are still large branch again, by further
   minwise shingles that the path itself selects; similar documents stay together
   with high probability, others part. A large node whose members mostly resemble its
   first document would only be copied from branch to branch, so it goes to the
   clusters as a whole. Small nodes are compared exhaustively by sketch. With similarity s a pair shares a root of one of t trees with
   probability 1 - (1-s)^t, over 0.999997 for s = 0.8 and t = 8.
3. *Clusters.* What the nodes suggest is joined to clusters, generously: members of
   a node that stays large after all branchings are joined without comparison.
4. *Confirmation.* The full shingle sets of a cluster's documents are compared, and
   only links that reach the threshold count. A document that is already connected
   is not compared again. Clusters too large for one task are split: all members
   meet a few hubs first, and then only members outside the largest connected
   part meet all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.text_arrays import ASCII_LOWER, FIRST, mixed, texts, words
from shelfmetrics.operators.baskets import connected_components
from shelfmetrics.session import materialize

TREES = 8
SAMPLES = 128
# Members of a node that are compared with each other; larger nodes branch.
NODE_SIZE = 500
LEVELS = 3
# Share of a large node's members like its first document from which on it branches no more.
MOSTLY_ALIKE = 0.8
# A sketch of 128 samples is off by 0.18 or more in one of a million pairs.
SKETCH_SLACK = 0.17
# Shingles of the clusters that one task confirms at a time.
TASK_SHINGLES = 4_000_000
HUBS = 64

_ODD = mixed(np.arange(TREES + 2 * SAMPLES, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.ChunkedArray | pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text: first row, hashes, and each row's offsets.

    A text of fewer than ``size`` words is one shingle; a text without words has none.
    """
    for part in texts(column):
        part = part._replace(data=ASCII_LOWER[part.data])
        found = words(part)
        n = np.diff(found.firsts)
        sums = FIRST.running(FIRST.spans(FIRST.running(part.data), found.starts, found.ends))
        row = np.repeat(np.arange(len(n)), np.where(n == 0, 0, np.maximum(n - size + 1, 1)))
        first_of_row = np.searchsorted(row, np.arange(len(n)))
        start = found.firsts[row] + np.arange(len(row)) - first_of_row[row]
        hashes = FIRST.spans(sums, start, start + np.minimum(n[row], size))
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        yield part.first_row, hashes[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def _sketches(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, offsets in shingle_sets(batch["text"], size):
                n = np.diff(offsets)
                full = np.flatnonzero(n)
                prints, roots = np.zeros((2, len(n)), np.uint64), np.zeros((len(n), TREES), np.uint64)
                samples = np.zeros((len(n), SAMPLES), np.uint8)
                if len(full):
                    at = offsets[full]
                    for k in range(2):
                        prints[k, full] = np.add.reduceat(mixed(hashes + _ODD[k]), at)
                    for k in range(TREES):
                        roots[full, k] = np.minimum.reduceat(hashes * _ODD[k], at)
                    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
                    odd = _ODD[TREES:].astype(np.uint32)
                    for k in range(SAMPLES):
                        least = np.minimum.reduceat(low * odd[2 * k] + high * odd[2 * k + 1], at)
                        samples[full, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
                ids = batch["doc_id"].slice(row, len(n))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, roots.size + 1, TREES, dtype=np.int32)), pa.array(roots.ravel().view(np.int64)))
                columns = [ids, pa.array(n.astype(np.int64)), *(pa.array(p.view(np.int64)) for p in prints), lists, pa.array([s.tobytes() for s in samples], pa.binary())]
                yield pa.record_batch(columns, names=["doc_id", "n_shingles", "print_a", "print_b", "roots", "sketch"])

    return make


def _first_connected(same: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links connect it with."""
    label, left = np.arange(len(same)), np.ones(len(same), bool)
    for first in range(len(same)):
        front = np.zeros(len(same), bool)
        front[first] = left[first]
        while front.any():
            label[front], left[front] = first, False
            front = same[front].any(axis=0) & left
    return label


def _node_links(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows in order of node: each member and the first of its node that sketches connect it with."""

    def links(node: np.ndarray, ids: np.ndarray, sketch: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(node, prepend=~node[:1], append=~node[-1:]))
        sizes = np.diff(edges)
        twos = edges[:-1][sizes == 2]
        twos = twos[(sketch[twos] == sketch[twos + 1]).mean(axis=1) >= least] if len(twos) else twos
        found = [(ids[twos], ids[twos + 1])]
        for at, n in zip(edges[:-1][sizes > 2], sizes[sizes > 2], strict=True):
            own = sketch[at : at + n]
            first = _first_connected(np.stack([(own == one).mean(axis=1) >= least for one in own]))
            other = np.flatnonzero(first != np.arange(n))
            found.append((ids[at + first[other]], ids[at + other]))
        return pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["src", "dst"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # rows of the last node, which the next batch may go on with
        for batch in chain(batches, [None]):
            parts = [x for x in (kept, batch) if x is not None]
            if not parts:
                continue
            table = pa.Table.from_batches(parts).combine_chunks()
            node = table["node"].to_numpy()
            to = int(np.searchsorted(node, node[-1])) if batch is not None and len(node) else len(node)
            kept = table.slice(to).combine_chunks().to_batches()[0] if to < len(node) else None
            if to:
                sketch = np.frombuffer(b"".join(table["sketch"][:to].to_pylist()), np.uint8).reshape(to, SAMPLES)
                yield links(node[:to], table["doc_id"].to_numpy()[:to], sketch)

    return compare


def _alike(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of members beside the sketch of their node's first document: whether the two are alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, SAMPLES) for c in ("sketch", "first_sketch"))
            yield pa.record_batch([batch["node"], pa.array(((one == other).mean(axis=1) >= least).astype(np.int32))], names=["node", "alike"])

    return compare


def _suggested_links(classes: DataFrame, least: float, node_size: int) -> DataFrame:
    """Links that the nodes of all trees suggest between the first documents of the classes."""
    nodes = classes.select("doc_id", "sketch", F.posexplode("roots").alias("tree", "root")).select("doc_id", "sketch", F.xxhash64("tree", "root").alias("node"))
    small, dense = [], []
    for level in range(LEVELS + 1):
        large = materialize(nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("src")).where(F.col("n") > node_size), "large_nodes")
        if large.isEmpty():
            small.append(nodes)
            break
        small.append(nodes.join(large, "node", "left_anti"))
        inside = materialize(nodes.join(large, "node"), "large_node_members")
        if level < LEVELS:
            firsts = inside.where("src = doc_id").select("node", F.col("sketch").alias("first_sketch"))
            compared = inside.join(firsts, "node").select("node", "sketch", "first_sketch").mapInArrow(_alike(least), "node bigint, alike int")
            settled = materialize(compared.groupBy("node").agg(F.avg("alike").alias("share")).where(F.col("share") >= MOSTLY_ALIKE).select("node"), "copied_nodes")
            dense.append(inside.join(settled, "node", "left_semi"))
            inside = inside.join(settled, "node", "left_anti")
        if level == LEVELS:
            dense.append(inside)
        else:
            chosen = F.array_distinct(F.array(*[F.pmod(F.xxhash64("node", F.lit(k)), F.lit(SAMPLES)).cast("int") for k in range(2)]))
            paths = inside.select("doc_id", "sketch", "node", F.explode(chosen).alias("sample"))
            branch = F.xxhash64("node", "sample", F.substring(F.col("sketch"), F.col("sample") + 1, F.lit(1)))
            nodes = materialize(paths.select("doc_id", "sketch", branch.alias("node")), "nodes")
    ranges = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = reduce(DataFrame.unionByName, small).repartition(ranges, "node").sortWithinPartitions("node", "doc_id")
    links = members.mapInArrow(_node_links(least), "src bigint, dst bigint")
    whole = [members.where("src != doc_id").select("src", F.col("doc_id").alias("dst")) for members in dense]
    return reduce(DataFrame.unionByName, whole, links)


class _Sets:
    """Shingle sets of the documents of a table, as numbers that equal shingles share."""

    def __init__(self, column: pa.ChunkedArray, size: int):
        parts = list(shingle_sets(column, size))
        self.n = np.concatenate([np.diff(offsets) for _, _, offsets in parts])
        self.offsets = np.concatenate([[0], np.cumsum(self.n)])
        self.codes = np.unique(np.concatenate([hashes for _, hashes, _ in parts]), return_inverse=True)[1]
        self._marked = np.zeros(len(self.codes) + 1, bool)

    def of(self, row: int) -> np.ndarray:
        return self.codes[self.offsets[row] : self.offsets[row + 1]]

    def linked(self, row: int, others: np.ndarray, codes: np.ndarray, at: np.ndarray, percent: int) -> np.ndarray:
        """Which of the rows ``others`` reach the threshold; ``at`` says whose each of ``codes`` is."""
        self._marked[self.of(row)] = True
        common = np.bincount(at[self._marked[codes]], minlength=len(others))
        self._marked[self.of(row)] = False
        return 100 * common >= percent * (self.n[row] + self.n[others] - common)


def _confirmed(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Of whole clusters: each document with the least id that confirmed links connect it with."""

    def connect(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
        sets, ids, cluster = _Sets(table["text"], size), table["doc_id"].to_numpy(), table["cluster"].to_numpy()
        edges = np.flatnonzero(np.diff(cluster, prepend=~cluster[:1], append=~cluster[-1:]))
        out = ids.copy()
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            rows, left = np.arange(a, b), np.ones(b - a, bool)
            codes, at = sets.codes[sets.offsets[a] : sets.offsets[b]], np.repeat(rows - a, sets.n[a:b])
            for start in range(b - a):
                if not left[start]:
                    continue
                left[start], front = False, [start]
                while front and left.any():
                    met = np.flatnonzero(left & sets.linked(a + front.pop(), rows, codes, at, percent))
                    if len(met):
                        out[a + met], left[met] = ids[a + start], False
                        front += met.tolist()
                        codes, at = codes[left[at]], at[left[at]]
        return pa.table([pa.array(ids), pa.array(out)], names=["doc_id", "component_id"])

    return connect


def _hub_links(size: int, percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Confirmed links between some members and some hubs of a cluster, without redundant ones."""

    def link(members: pa.Table, hubs: pa.Table) -> pa.Table:
        m, h = members.num_rows, hubs.num_rows
        if not m or not h:
            return pa.table([pa.array([], pa.int64())] * 2, names=["src", "dst"])
        sets = _Sets(pa.chunked_array([*members["text"].chunks, *hubs["hub_text"].chunks]), size)
        ids, hub_ids = members["doc_id"].to_numpy(), hubs["hub_doc_id"].to_numpy()
        codes, at = sets.codes[: sets.offsets[m]], np.repeat(np.arange(m), sets.n[:m])
        first, pairs = np.full(m, -1), set()
        for k in range(h):
            met = np.flatnonzero(sets.linked(m + k, np.arange(m), codes, at, percent))
            pairs |= {(int(hub_ids[j]), int(hub_ids[k])) for j in np.unique(first[met]) if j >= 0}
            first[met[first[met] < 0]] = k
        own = np.flatnonzero(first >= 0)
        pairs |= set(zip(hub_ids[first[own]].tolist(), ids[own].tolist(), strict=True))
        src, dst = zip(*pairs, strict=True) if pairs else ((), ())
        return pa.table([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return link


def _split_cluster_links(texts_of: DataFrame, weights: DataFrame, size: int, percent: int, task_shingles: int) -> DataFrame:
    """Links of clusters too large for one task; ``texts_of`` has their documents with texts."""
    parts = F.ceil(F.col("weight") / F.lit(task_shingles)).cast("int")
    members = texts_of.join(weights.select("cluster", parts.alias("parts")), "cluster")
    members = members.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))

    def meet(hubs: DataFrame) -> DataFrame:
        """Every member of a cluster against every hub, in blocks of both."""
        blocks = hubs.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / F.lit(task_shingles)).cast("int").alias("blocks"))
        hubs = hubs.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks")).cast("int"))
        hubs = hubs.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        dealt = members.join(blocks, "cluster").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        keys, columns = ["cluster", "part", "block"], ["cluster", "part", "block", "doc_id", "text"]
        hubs = hubs.select(*[F.col(c).alias(f"hub_{c}") for c in columns])
        pairs = dealt.select(columns).groupBy(keys).cogroup(hubs.groupBy(*[f"hub_{c}" for c in keys]))
        return materialize(pairs.applyInArrow(_hub_links(size, percent), "src bigint, dst bigint"), "hub_links")

    few = members.groupBy("cluster", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(HUBS))).agg(F.min("doc_id").alias("doc_id"))
    links = meet(members.join(few.select("doc_id"), "doc_id", "left_semi"))
    labels = connected_components(links)
    known = members.select("cluster", "doc_id").join(labels.withColumnRenamed("v", "doc_id"), "doc_id")
    largest = known.groupBy("cluster", "label").agg(F.count("*").alias("n")).groupBy("cluster").agg(F.max_by("label", F.struct("n", "label")).alias("label"))
    inside = known.join(largest, ["cluster", "label"], "left_semi")
    return links.unionByName(meet(members.join(inside, "doc_id", "left_anti")))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80, node_size: int = NODE_SIZE, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the least id among all documents that a chain of links
    connects with this one, itself included. Words are separated by ASCII white
    space, and A-Z count as a-z. Only ``doc_id`` (unique, not null) and ``text``
    are read. A text with fewer than ``shingle_words`` words is a single
    shingle; a null text or one without words has none and is linked with
    nothing. An empty table gives an empty result.
    """
    source = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, roots array<bigint>, sketch binary"
    sketches = materialize(source.mapInArrow(_sketches(shingle_words), schema), "sketches")
    prints = ["print_a", "print_b", "n_shingles"]
    firsts = materialize(sketches.where("n_shingles > 0").groupBy(prints).agg(F.min("doc_id").alias("first_id")), "classes")
    classes = sketches.select("doc_id", "sketch", "roots").join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    classes = materialize(classes, "class_sketches")

    links = _suggested_links(classes, percent / 100 - SKETCH_SLACK, node_size)
    clusters = connected_components(links).select(F.col("v").alias("doc_id"), F.col("label").alias("cluster"))
    clusters = clusters.join(sketches.select("doc_id", "n_shingles"), "doc_id")
    weights = materialize(clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("weight")).where(F.col("weight") > task_shingles), "large_clusters")
    bins = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordinary = clusters.join(weights, "cluster", "left_anti").withColumn("bin", F.pmod(F.xxhash64("cluster"), F.lit(bins)))
    found = source.join(ordinary, "doc_id").groupBy("bin").applyInArrow(_confirmed(shingle_words, percent), "doc_id bigint, component_id bigint")
    if not weights.isEmpty():
        split = materialize(source.join(clusters.join(weights, "cluster", "left_semi"), "doc_id"), "large_cluster_texts")
        connected = connected_components(_split_cluster_links(split, weights, shingle_words, percent, task_shingles))
        found = found.unionByName(connected.select(F.col("v").alias("doc_id"), F.col("label").alias("component_id")))

    # A document belongs where its class does; a class that nothing confirmed is a group of its own.
    by_class = firsts.join(found.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    by_class = by_class.select(*prints, F.coalesce("component_id", "first_id").alias("component_id"))
    return sketches.select("doc_id", *prints).join(by_class, prints, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
