"""Models of texts: accuracy on rows they have not seen, and an exact small case. All texts are made up for the test."""

import math
import random
from collections import Counter, defaultdict

import numpy as np

from shelfmetrics.llm import quality_model, word_model
from shelfmetrics.llm.language_id import identify_language, train_language_id
from shelfmetrics.llm.quality_model import gram_chances, score_quality
from shelfmetrics.llm.text_arrays import texts
from shelfmetrics.llm.toxicity import forward_backward, score_toxicity, tag_words, train_toxicity

ODD = [None, "", " \n ", "12 345!", "x" * 200_000, "é"]


def sentences(rng, syllables, n):
    return "\n".join(" ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(12)) for _ in range(n))


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    score, t = rng.normal(size=7), rng.normal(size=(2, 2))
    starts, length = np.array([0, 4]), np.array([4, 3])
    toxic, changes = forward_backward(score, starts, length, t)
    want, pairs = np.zeros(7), np.zeros((2, 2))
    for a, n in zip(starts, length, strict=True):
        paths = [[k >> j & 1 for j in range(n)] for k in range(1 << n)]
        weight = np.exp([sum(score[a + j] * p[j] for j in range(n)) + sum(t[p[j - 1], p[j]] for j in range(1, n)) for p in paths])
        for p, w in zip(paths, weight / weight.sum(), strict=True):
            want[a : a + n] += w * np.array(p)
            for j in range(1, n):
                pairs[p[j - 1], p[j]] += w
    assert np.allclose(toxic, want) and np.allclose(changes, pairs)


def test_long_lines_are_tagged_as_one_chain():
    rng = np.random.default_rng(1)
    length = np.array([3, 10_000, 64, 65, 129, 1, 700])
    starts = np.cumsum(length) - length
    # Tags that hardly change carry a word's influence far beyond its piece.
    score, t = rng.normal(scale=0.3, size=length.sum()), np.array([[4.0, -4.0], [-4.0, 4.0]])
    order = np.argsort(-length)
    want, _ = forward_backward(score, starts[order], length[order], t)
    assert np.allclose(tag_words(score, starts, length, t), want, atol=1e-12)
    assert len(tag_words(np.zeros(0), np.zeros(0, int), np.zeros(0, int), t)) == 0


def test_toxicity_of_unseen_documents(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(400):
        ws = sentences(rng, ["ba", "ko", "li", "te", "mu"], 6).split(" ")
        if toxic := i % 4 == 0:
            for _ in range(4):
                ws.insert(rng.randrange(len(ws)), rng.choice(["vilezor", "vilezors!", "Grubnak"]))
        rows.append((i, " ".join(ws), i))
        labels.append((i, int(toxic)))
    rows += [(1000 + k, t, 0) for k, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    known = spark.createDataFrame([x for x in labels if x[0] < 300] + [(1000, 1), (1001, None), (5000, 1)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in score_toxicity(docs, train_toxicity(docs, known)).collect()}
    assert np.mean([(got[i]["score"] >= 0.5) == bool(y) for i, y in labels if i >= 300]) > 0.97
    for i in (300, 304):
        text = rows[i][1].encode()
        assert {text[s["start"] : s["end"]].decode() for s in got[i]["spans"]} <= {"vilezor", "vilezors", "Grubnak"} and got[i]["spans"]
    assert all(got[1000 + k]["score"] < 0.5 for k in range(len(ODD)))
    nothing = train_toxicity(docs, known.limit(0))
    assert score_toxicity(docs, nothing).count() == len(rows)


def test_language_of_unseen_documents(spark):
    rng = random.Random(2)
    tongues = {"aa": ["ba", "ko", "li", "é"], "bb": ["shu", "ing", "the", "or"], "cc": ["ß", "ung", "ich", "li"]}
    rows = [(i, sentences(rng, tongues[t], 3), t) for i in range(300) for t in [rng.choice(list(tongues))]]
    rows += [(1000 + k, t, None) for k, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_id(docs.where("doc_id < 200"))
    got = {r["doc_id"]: r for r in identify_language(docs, model).collect()}
    assert np.mean([got[i]["language"] == t for i, _, t in rows[200:300]]) > 0.97
    assert [got[1000 + k]["language"] == "und" for k in range(len(ODD))] == [True, True, True, True, False, False]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["language"] for r in identify_language(docs, train_language_id(docs.limit(0))).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rng = random.Random(6)
    rows = [(i, sentences(rng, ["shu", "ing"] if i % 150 else ["ko", "é"], 2), "xy"[i % 150 == 0]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_id(docs, sample=30)
    assert model.languages == ["x", "y"]
    new = spark.createDataFrame([(i, sentences(rng, ["ko", "é"], 2)) for i in range(20)], "doc_id long, text string")
    assert {r["language"] for r in identify_language(new, model).collect()} == {"y"}


def test_chances_of_all_characters_sum_to_one(spark):
    rng = random.Random(3)
    text = sentences(rng, ["a", "b", "ab", "bca"], 40)
    letters = sorted(set(text))
    contexts = ["abc", "zzz", "ab ", text[:3]]
    asked = spark.createDataFrame([(c + x,) for c in contexts for x in letters], "gram string")
    got = defaultdict(float)
    counts = Counter(text[k : k + 4] for k in range(len(text) - 3))
    for r in gram_chances(spark.createDataFrame(list(counts.items()), "gram string, n bigint"), asked).collect():
        got[r["gram"][:3]] += math.exp(r["log_chance"])
    unseen = 1 / (len(letters) + 1)
    assert all(1 - unseen <= total <= 1 + 1e-9 for total in got.values())


def test_counts_equal_plain_ones():
    import pyarrow as pa

    strings = ["abcabcé", "ébcabc", None, "abc", "xabca" * 50]
    counted = np.array([True, False, True, True, True])
    grams, counts = quality_model._distinct_grams(pa.array(strings), counted)
    want = Counter({s[k : k + 4]: 0 for s in strings if s for k in range(len(s) - 3)})
    want.update(s[k : k + 4] for s, c in zip(strings, counted, strict=True) if s and c for k in range(len(s) - 3))
    assert dict(zip(grams, counts.tolist(), strict=True)) == want


def test_chances_of_all_words_sum_to_one(spark):
    rng = random.Random(3)
    text = sentences(rng, ["a", "b", "ab", "bca"], 40)
    vocabulary = sorted(set(text.split()))
    contexts = [text.split()[:2], text.split()[70:72], ["zzz", "zzz"], ["zzz", "ab"]]
    asked = [c + end for c in contexts for end in [[], *([x] for x in vocabulary)]]
    docs = spark.createDataFrame([(0, text, "x"), *((k + 1, " ".join(ws), "x") for k, ws in enumerate(asked))], "doc_id long, text string, lang string")
    log_chance = {r["doc_id"]: -r["n_grams"] * math.log(r["perplexity"]) for r in score_quality(docs, docs.where("doc_id = 0")).collect()}
    unseen = 1 / (len(vocabulary) + 1)
    for k in range(1, len(asked) + 1, len(vocabulary) + 1):
        total = sum(math.exp(log_chance[k + j] - log_chance[k]) for j in range(1, len(vocabulary) + 1))
        assert 1 - unseen - 1e-9 <= total <= 1 + 1e-9


def test_word_counts_equal_plain_ones():
    import pyarrow as pa

    strings = ["ab c ab c é", "é c\nab c", None, "ab", "x ab  c " * 50, "ab 你好c"]
    split = [["ab", "c", "ab", "c", "é"], ["é", "c", "ab", "c"], [], ["ab"], ["x", "ab", "c"] * 50, ["ab", "你", "好", "c"]]
    table = pa.table({"doc_id": range(6), "text": strings})
    code = {w: int(word_model._grams(next(texts(pa.array([w]))))[1][-1].view(np.int64)[0]) for ws in split for w in ws}
    start = int(np.array([word_model.START]).view(np.int64)[0])
    want = Counter()
    for k in (0, 2, 3, 4, 5):
        ws = [start, start, *(code[w] for w in split[k])]
        want.update(zip(ws, ws[1:], ws[2:]))
    got = word_model._trusted_grams((), table, pa.table({"doc_id": [0, 2, 3, 4, 5]})).to_pylist()
    assert {(r["a"], r["b"], r["c"]): r["n"] for r in got} == want


def test_quality_sees_the_order_of_words(spark):
    rng = random.Random(5)
    names = [f"unn{a}{b}edd" for a in "bcdfgh" for b in "aeiou"]  # alike at both ends
    follows = {w: rng.sample(names, 2) for w in names}

    def text():
        ws = [rng.choice(names)]
        while len(ws) < 80:
            ws.append(rng.choice(follows[ws[-1]]))
        return ws

    rows = [(i, " ".join(text() if i < 200 else rng.sample(ws := text(), len(ws))), "x") for i in range(250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in score_quality(docs, docs.where("doc_id < 100").select("doc_id")).collect()}
    assert np.mean([got[i]["keep"] for i in range(100, 200)]) > 0.9
    assert not any(got[i]["keep"] for i in range(200, 250))
    # Trusted texts look no better than new ones of the same kind.
    seen, new = (np.mean([math.log(got[i]["perplexity"]) for i in ids]) for ids in (range(100), range(100, 200)))
    assert abs(seen - new) < 0.05


def test_quality_keeps_text_like_the_trusted(spark):
    rng = random.Random(4)
    rows = [(i, sentences(rng, ["ba", "ko", "li", "te"], 5), ["x", None][i % 2]) for i in range(200)]
    rows += [(i, "".join(rng.choice("$#%&ba") for _ in range(300)), "x") for i in range(200, 240)]
    rows += [(1000 + k, t, "y") for k, t in enumerate(ODD)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, part int")
    got = {r["doc_id"]: r for r in score_quality(docs, docs.where("doc_id < 100").select("doc_id")).collect()}
    assert len(got) == len(rows)
    assert np.mean([got[i]["keep"] for i in range(100, 200)]) > 0.9
    assert not any(got[i]["keep"] for i in range(200, 240))
    assert got[1000]["perplexity"] is None and not got[1000]["keep"]
    assert score_quality(docs.limit(0), docs.select("doc_id").limit(0)).count() == 0
