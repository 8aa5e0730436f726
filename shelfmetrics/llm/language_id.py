"""Language identification: multinomial logistic regression on character n-grams.

Texts are read as letters, with everything else as a space. Their n-grams of one to
three characters are hashed to a fixed number of features, weighted by TF-IDF and
scaled to a common sum. The regression is trained one document at a time by
follow-the-regularised-leader with an elastic-net penalty, which keeps few weights
different from zero; a temperature fitted on documents set aside calibrates its
probabilities.

Document frequencies and the list of languages cover all training documents. The weights
are fitted on a bounded sample: about ``sample`` documents of each language, chosen by the
hash of their ids, and all documents of a language that has no more than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.text_arrays import ASCII_LOWER, FIRST, Texts, texts

FEATURES = 1 << 16
LENGTHS = (1, 2, 3)
SCALE = 40.0  # what the features of a text sum up to
UNKNOWN = "und"

_SPACED = np.array([ASCII_LOWER[b] if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def _grams(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every n-gram that begins with a letter or at a word's edge."""
    data = _SPACED[part.data]
    capitals = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[capitals] += 32  # accented capitals of Latin-1
    begins = (data & 0xC0) != 0x80
    begins[1:] &= (data[1:] != 32) | (data[:-1] != 32)
    starts = np.append(np.flatnonzero(begins), len(data))
    firsts = np.searchsorted(starts[:-1], part.offsets)
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    sums, rows, features = FIRST.running(data), [], []
    for n in LENGTHS:
        whole = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :]) if len(row) >= n else np.zeros(0, np.int64)
        rows.append(row[whole])
        features.append((FIRST.spans(sums, starts[whole], starts[whole + n]) >> np.uint64(48)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(features)


def _has_letter(part: Texts) -> np.ndarray:
    ascii_letters = np.concatenate([[0], np.cumsum((_SPACED[part.data] != 32) & (part.data < 128))])
    found = ascii_letters[part.offsets[1:]] > ascii_letters[part.offsets[:-1]]
    for k in np.flatnonzero(~found & (np.diff(part.offsets) > 0)):
        found[k] = any(map(str.isalpha, part.data[part.offsets[k] : part.offsets[k + 1]].tobytes().decode()))
    return found


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for part in texts(batch["text"]):
            row, feature = _grams(part)
            for at in range(0, len(part.offsets) - 1, 256):  # 16 MB of flags at a time
                own = (row >= at) & (row < at + 256)
                present = np.zeros((256, FEATURES), bool)
                present[row[own] - at, feature[own]] = True
                total += present.sum(axis=0)
    used = np.flatnonzero(total)
    yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["feature", "n"])


def _vector(idf: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of one text and their scaled TF-IDF values."""
    used, n = np.unique(feature, return_counts=True)
    value = n * idf[used]
    return used, SCALE * value / max(value.sum(), 1e-12)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(column: pa.ChunkedArray, labels: np.ndarray, languages: list[str], idf: np.ndarray, epochs: int = 2, alpha: float = 0.5, l1: float = 0.02, l2: float = 0.05) -> LanguageModel:
    """Fit the weights on four fifths of the texts, and the temperature on the others."""
    vectors = []
    for part in texts(column):
        row, feature = _grams(part)
        order = np.argsort(row, kind="stable")
        edges = np.searchsorted(row[order], np.arange(len(part.offsets)))
        vectors += [_vector(idf, feature[order[a:b]]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    z, n = np.zeros((2, FEATURES, len(languages)))

    def weights(used) -> np.ndarray:
        shrunk = np.sign(z[used]) * np.maximum(np.abs(z[used]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[used])) / alpha + l2)

    for _ in range(epochs):
        for k, (used, value) in enumerate(vectors):
            if k % 5:
                w = weights(used)
                error = _softmax(value @ w)
                error[labels[k]] -= 1
                gradient = value[:, None] * error
                step = (np.sqrt(n[used] + gradient**2) - np.sqrt(n[used])) / alpha
                z[used] += gradient - step * w
                n[used] += gradient**2
    model = LanguageModel(languages, idf, weights(slice(None)).astype(np.float32))
    if vectors:
        logits = np.array([value @ model.weights[used] for used, value in vectors[::5]])
        own = labels[::5]
        # From high to low: where all texts are told apart ever more clearly, the first that gets as good as certain counts.
        loss = {t: -np.log(_softmax(logits / t)[np.arange(len(own)), own] + 1e-12).mean() for t in np.geomspace(1e3, 1e-3, 240)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def train_language_id(documents: DataFrame, sample: int = 1500) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the given documents; rows with a null in either are left out."""
    known = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy("lang").toArrow()
    counts = known.select("text").mapInArrow(_count_documents, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(FEATURES)
    frequency[counts["feature"].to_numpy()] = counts["n"].to_numpy()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))  # from 0 to 1
    of_language = F.broadcast(documents.sparkSession.createDataFrame(sizes, "lang string, n bigint"))
    table = known.join(of_language, "lang").where(place * F.col("n") < sample).select("text", "lang").toArrow()
    languages = sizes["lang"].to_pylist()
    number = {language: k for k, language in enumerate(languages)}
    labels = np.array([number[x] for x in table["lang"].to_pylist()], np.int64)
    n = sum(sizes["n"].to_pylist())
    return fit(table["text"], labels, languages, np.log((1 + n) / (1 + frequency)) + 1)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``language`` and ``score`` (its probability) of each document.

    Texts that are null or have no letter are ``und`` with score 0. Whole texts are
    read; only ``doc_id`` and ``text`` are used. Without any training document all
    texts are ``und``.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.concatenate([model.idf[:, None] * model.weights, model.idf[:, None]], axis=1).astype(np.float32)
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in texts(batch["text"]):
                row, feature = _grams(part)
                n = len(part.offsets) - 1
                sums = np.stack([np.bincount(row, table[feature, k], n) for k in range(table.shape[1])], axis=1)
                known = _has_letter(part) & bool(model.languages)
                score, best = np.zeros(n), np.full(n, -1)
                if known.any():
                    chance = _softmax(SCALE * sums[known, :-1] / np.maximum(sums[known, -1:], 1e-12) / model.temperature)
                    score[known], best[known] = chance.max(axis=1), chance.argmax(axis=1)
                ids = batch["doc_id"].slice(part.first_row, n)
                yield pa.record_batch([ids, pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "language", "score"])

    source = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return source.mapInArrow(identify, "doc_id bigint, language string, score double")
