"""Toxic passages and document scores from a linear-chain conditional random field.

The field tags every word as clean or toxic, given the word, its first bytes and its
neighbours' tags. Training data carry labels for whole documents, so labelled tokens
are derived first: a word of a toxic document is toxic when the word, or its beginning,
stands in many different surroundings in toxic documents and hardly any in clean ones.
(Counting surroundings keeps copies of one document from making all its words toxic.)

Forward-backward gives each word's probability of being toxic. A document's score is a
logistic function of the sum and the maximum of these, fitted to the document labels. The sum
takes only what exceeds the probability of a word without any evidence, so a long clean
document does not add up to a toxic one.

The field is fitted on a bounded sample of labelled documents (``sample`` of each label,
the ones whose ids hash lowest); the model is a few thousand weights. Scoring reads whole
texts. A chain is a line of text of any length. Scoring works on pieces of a long line side by
side and hands each the exact messages of the words before and after it (``tag_words``); the field's
weights are fitted on pieces of ``PIECE_WORDS`` words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmetrics.llm.text_arrays import ASCII_LOWER, FIRST, Texts, Words, mixed, texts, words

PIECE_WORDS = 64
PREFIX_BYTES = (4, 5, 6, 7, 8)
LEAST_SURROUNDINGS = 6
LEAST_ODDS = 25.0
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FILTER_BITS = 22


@dataclass
class ToxicityModel:
    """``features`` (sorted hashes) and their weights; transition scores; document weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    document: np.ndarray

    def __post_init__(self):
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.features >> np.uint64(64 - _FILTER_BITS)] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are features, and which ones."""
        if not len(self.features):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.features, hashes[maybe]), len(self.features) - 1)
        known = self.features[at] == hashes[maybe]
        return maybe[known], at[known]


def _read(part: Texts) -> tuple[Texts, Words]:
    part = part._replace(data=ASCII_LOWER[part.data])
    return part, words(part, NOT_WORD)


def _features(part: Texts, found: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word numbers, feature hashes): whole words, then beginnings of longer ones."""
    sums = FIRST.running(part.data)
    yield np.arange(len(found.starts)), FIRST.spans(sums, found.starts, found.ends)
    length = found.ends - found.starts
    for n in PREFIX_BYTES:
        long = np.flatnonzero(length >= n)
        yield long, mixed(FIRST.spans(sums, found.starts[long], found.starts[long] + n) + np.uint64(n))


def _lines(part: Texts, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each line that has words."""
    n = len(found.starts)
    lines = np.concatenate([[0], np.cumsum(part.data == 10)])[found.starts]
    row = np.repeat(np.arange(len(found.firsts) - 1), np.diff(found.firsts))
    new = np.ones(n, bool)
    new[1:] = (np.diff(lines) != 0) | (np.diff(row) != 0)
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, n))


class _Pieces(NamedTuple):
    """Pieces of lines, longest first, with the number of each piece's line and its place there."""

    starts: np.ndarray
    length: np.ndarray
    line: np.ndarray
    place: np.ndarray


def _pieces(starts: np.ndarray, length: np.ndarray) -> _Pieces:
    count = -(-length // PIECE_WORDS)
    line = np.repeat(np.arange(len(length)), count)
    place = np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)
    size = np.minimum(length[line] - place * PIECE_WORDS, PIECE_WORDS)
    order = np.argsort(-size, kind="stable")
    return _Pieces(*(x[order] for x in (starts[line] + place * PIECE_WORDS, size, line, place)))


def forward_backward(
    score: np.ndarray, starts: np.ndarray, length: np.ndarray, transitions: np.ndarray, times: np.ndarray | None = None, messages: tuple[np.ndarray, np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of the toxic tag, and expected numbers of tag changes.

    ``score`` is the log odds that the word itself gives; ``transitions[i, j]`` the
    score of tag j after tag i. Chains are ordered by length, so that step t works on
    the first ones only. ``times`` says how often each chain counts in the tag changes.
    ``messages`` are what each chain's first and last tag receive from words outside it.
    """
    times = np.ones(len(length)) if times is None else times
    entering, back = np.ones((2, len(length), 2)) if messages is None else messages
    gain, t = np.exp(np.clip(score, -30, 30)), np.exp(transitions)
    ahead = np.zeros((len(score), 2))
    active = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), "right")
    for step, n in enumerate(active):
        at = starts[:n] + step
        before = ahead[at - 1] @ t if step else entering[:n]
        now = before * np.stack([np.ones(n), gain[at]], axis=1)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    toxic, changes, back = np.zeros(len(score)), np.zeros((2, 2)), back.copy()
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        both = ahead[at] * back[:n]
        toxic[at] = both[:, 1] / both.sum(axis=1)
        if step:
            later = back[:n] * np.stack([np.ones(n), gain[at]], axis=1)
            pairs = ahead[at - 1][:, :, None] * t * later[:, None, :]
            changes += (pairs * (times[:n] / pairs.sum(axis=(1, 2)))[:, None, None]).sum(axis=0)
            back[:n] = later @ t.T
            back[:n] /= back[:n].sum(axis=1, keepdims=True)
    return toxic, changes


def _messages(score: np.ndarray, pieces: _Pieces, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the first and last tag of each piece receive from the other pieces of its line.

    A piece passes a message on through one matrix of two rows and columns, the product over its
    words. So a line takes as many steps as it has pieces, and all lines take them together.
    """
    entering, leaving = np.ones((2, len(pieces.starts), 2))
    count = np.bincount(pieces.line)
    held = np.flatnonzero(count[pieces.line] > 1)
    if not len(held):
        return entering, leaving
    gain, t = np.exp(np.clip(score, -30, 30)), np.exp(transitions)
    passing, length = np.tile(np.eye(2), (len(held), 1, 1)), pieces.length[held]
    for step in range(length[0]):
        n = np.searchsorted(-length, -step, "left")  # pieces that have this word
        now = passing[:n] @ t if step else passing[:n]
        now = now * np.stack([np.ones(n), gain[pieces.starts[held[:n]] + step]], axis=1)[:, None, :]
        passing[:n] = now / now.sum(axis=(1, 2), keepdims=True)
    # By place in the line, lines of most pieces first: those with a piece at a place are the first ones.
    order = np.lexsort((pieces.line[held], -count[pieces.line[held]], pieces.place[held]))
    ends = np.cumsum(np.bincount(pieces.place[held]))
    steps = np.split(order, ends[:-1])
    message = np.ones((len(steps[0]), 2))
    for of in steps:
        message = message[: len(of)]
        entering[held[of]] = message
        message = (message[:, None, :] @ passing[of] @ t)[:, 0]
        message /= message.sum(axis=1, keepdims=True)
    message = np.ones((len(steps[0]), 2))
    for of in reversed(steps):
        n = len(of)
        leaving[held[of]] = message[:n]
        message[:n] = (t @ (passing[of] @ message[:n, :, None]))[:, :, 0]
        message[:n] /= message[:n].sum(axis=1, keepdims=True)
    return entering, leaving


def tag_words(score: np.ndarray, starts: np.ndarray, length: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's probability of the toxic tag, given the first word and length of each line."""
    pieces = _pieces(starts, length)
    return forward_backward(score, pieces.starts, pieces.length, transitions, messages=_messages(score, pieces, transitions))[0]


def _background(model: ToxicityModel) -> float:
    """The highest probability of being toxic that a word gets where no word is a feature."""
    length = np.arange(1, PIECE_WORDS + 1)
    return tag_words(np.full(length.sum(), model.bias), np.cumsum(length) - length, length, model.transitions).max()


def _document_features(toxic: np.ndarray, firsts: np.ndarray, background: float) -> np.ndarray:
    """1, the logarithm of the expected number of toxic words beyond the background, and the highest probability."""
    out = np.zeros((len(firsts) - 1, 3))
    out[:, 0] = 1
    full = np.flatnonzero(np.diff(firsts))
    if len(full):
        out[full, 1] = np.log1p(np.add.reduceat(np.maximum(toxic - background, 0), firsts[full]))
        out[full, 2] = np.maximum.reduceat(toxic, firsts[full])
    return out


def _associated(parts: list, labels: np.ndarray) -> np.ndarray:
    """Hashes of the words and beginnings that mark toxic documents."""
    seen = [], []
    for part, found in parts:
        row = np.repeat(np.arange(len(found.firsts) - 1), np.diff(found.firsts)) + part.first_row
        whole = None
        for at, hashes in _features(part, found):
            if whole is None:
                whole = hashes
                around = mixed(np.roll(whole, 1) ^ mixed(np.roll(whole, -1)))
            for label in (0, 1):
                own = labels[row[at]] == label
                seen[label].append(np.unique(np.stack([hashes[own], around[at[own]]]), axis=1)[0] if label else hashes[own])
    toxic, n = np.unique(np.concatenate(seen[1]), return_counts=True)
    toxic, n = toxic[n >= LEAST_SURROUNDINGS], n[n >= LEAST_SURROUNDINGS]
    clean = np.concatenate(seen[0])
    at = np.searchsorted(toxic, clean)
    hit = at < len(toxic)
    hit[hit] = toxic[at[hit]] == clean[hit]
    in_clean = np.bincount(at[hit], minlength=len(toxic))
    words_of = [sum(len(x) for x in s) for s in seen]
    odds = (n / max(words_of[1], 1)) / ((in_clean + 0.5) / max(words_of[0], 1))
    return toxic[odds >= LEAST_ODDS]


class _Condensed(NamedTuple):
    """Chains of all training texts, those without any feature once for each length."""

    at: np.ndarray
    which: np.ndarray
    tags: np.ndarray
    starts: np.ndarray
    length: np.ndarray
    times: np.ndarray


def _condensed(data: list) -> _Condensed:
    """Chains without features differ in length only, so equal ones are counted, not repeated."""
    ats, whiches, hits, lengths, size, plain = [], [], [], [], 0, np.zeros(PIECE_WORDS + 1, np.int64)
    for at, which, tags, lines, _ in data:
        starts, length, *_ = _pieces(*lines)
        by_place = np.argsort(starts)
        owner = by_place[np.searchsorted(starts[by_place], at, "right") - 1]
        held = np.zeros(len(starts), bool)
        held[owner] = True
        plain += np.bincount(length[~held], minlength=len(plain))
        moved = size + np.cumsum(length * held) - length
        ats.append(at - starts[owner] + moved[owner])
        whiches.append(which)
        hits.append(ats[-1][tags[at]])
        lengths.append(length[held])
        size += int(lengths[-1].sum())
    alike = np.flatnonzero(plain)
    length = np.concatenate([*lengths, alike])
    times = np.concatenate([np.ones(len(length) - len(alike)), plain[alike]])
    tags = np.zeros(length.sum(), bool)
    tags[np.concatenate(hits)] = True
    order = np.argsort(-length, kind="stable")
    return _Condensed(np.concatenate(ats), np.concatenate(whiches), tags, (np.cumsum(length) - length)[order], length[order], times[order])


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method with a weak ridge penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def fit(column: pa.ChunkedArray, labels: np.ndarray, rounds: int = 40) -> ToxicityModel:
    """Fit the field, then the document score, on labelled texts.

    Without texts of both labels there is nothing to tell apart, and all texts score 0.
    """
    if len(np.unique(labels)) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0, np.zeros((2, 2)), np.array([-1000.0, 0, 0]))
    parts = [_read(part) for part in texts(column)]
    features = _associated(parts, labels)
    model = ToxicityModel(features, np.zeros(len(features)), -4.0, np.zeros((2, 2)), np.zeros(3))
    data = []
    for part, found in parts:
        known = [(at[rows], which) for at, hashes in _features(part, found) for rows, which in [model.places(hashes)]]
        at, which = (np.concatenate(x) for x in zip(*known, strict=True))
        tags = np.zeros(len(found.starts), bool)
        tags[at] = True
        tags &= labels[np.repeat(np.arange(len(found.firsts) - 1), np.diff(found.firsts)) + part.first_row] == 1
        data.append((at, which, tags, _lines(part, found), found.firsts))
    # Adaptive gradient ascent on the likelihood of the tags.
    chains, total = _condensed(data), [np.zeros(len(features)), 0.0, np.zeros((2, 2))]
    by_place = np.argsort(chains.starts)
    often = np.repeat(chains.times[by_place], chains.length[by_place])  # how often each word counts
    inner = np.ones(len(chains.tags), bool)
    inner[chains.starts] = False
    pairs = np.flatnonzero(inner)
    changed = np.bincount(2 * chains.tags[pairs - 1] + chains.tags[pairs], often[pairs], 4).reshape(2, 2)
    for _ in range(rounds):
        score = model.bias + np.bincount(chains.at, model.weights[chains.which], len(chains.tags))
        toxic, changes = forward_backward(score, chains.starts, chains.length, model.transitions, chains.times)
        off = chains.tags - toxic
        gradient = [np.bincount(chains.which, off[chains.at], len(features)) - 0.5 * model.weights, off @ often, changed - changes - 0.5 * model.transitions]
        for k, g in enumerate(gradient):
            total[k] = total[k] + g * g
        step = [0.5 * g / (np.sqrt(s) + 1e-9) for g, s in zip(gradient, total, strict=True)]
        model.weights, model.bias, model.transitions = model.weights + step[0], model.bias + step[1], model.transitions + step[2]
    documents, background = [], _background(model)
    for at, which, tags, lines, firsts in data:
        score = model.bias + np.bincount(at, model.weights[which], len(tags))
        documents.append(_document_features(tag_words(score, *lines, model.transitions), firsts, background))
    model.document = _logistic(np.concatenate(documents), labels)
    return model


def train_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 2000) -> ToxicityModel:
    """Fit on at most ``sample`` labels of each kind; null labels and documents without text are left out.

    The labels are drawn first and the few drawn are broadcast, so no text is shuffled.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).limit(sample) for k in (0, 1)]
    texts_of = documents.select("doc_id", "text").where("text is not null")
    table = texts_of.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").select("text", "toxic").toArrow()
    return fit(table["text"], table["toxic"].to_numpy().astype(int))


_SCORED = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    ]
)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """``score`` from 0 to 1 and the ``spans`` of toxic words (byte offsets in UTF-8) of a text column.

    Null and empty texts get the score of a text without toxic words.
    """

    def tag(column: pa.Array) -> pa.Array:
        scores, counts, places, background = [], [], [], _background(model)
        for part in texts(column):
            part, found = _read(part)
            points = np.full(len(found.starts), model.bias)
            for at, hashes in _features(part, found):
                rows, which = model.places(hashes)
                np.add.at(points, at[rows], model.weights[which])
            toxic = tag_words(points, *_lines(part, found), model.transitions)
            logit = _document_features(toxic, found.firsts, background) @ model.document
            scores.append(1 / (1 + np.exp(-np.clip(logit, -500, 500))))
            hits = np.flatnonzero(toxic >= 0.5)
            row = np.searchsorted(found.firsts, hits, "right") - 1
            counts.append(np.bincount(row, minlength=len(logit)))
            places.append(np.stack([found.starts[hits], found.ends[hits]]) - part.offsets[row])
        if not scores:
            return pa.array([], pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in np.concatenate(places, axis=1)], ["start", "end"])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(pa.array(offsets), spans)], ["score", "spans"])

    return F.arrow_udf(tag, _SCORED)(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` of each document; see :func:`toxicity`."""
    return documents.select("doc_id", toxicity("text", model).alias("found")).select("doc_id", "found.score", "found.spans")
