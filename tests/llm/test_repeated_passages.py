"""Passage removal against a plain comparison of all windows."""

import random

from shelfmetrics.llm.repeated_passages import remove_repeated_passages


def by_brute_force(rows, window):
    lists = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(lists):
        for k in range(len(lists[i]) - window + 1):
            first.setdefault(tuple(lists[i][k : k + window]), i)
    out = {}
    for i, ws in lists.items():
        gone = set()
        for k in range(len(ws) - window + 1):
            if first[tuple(ws[k : k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (len(ws), len(gone), b" ".join(w for k, w in enumerate(ws) if k not in gone).decode())
    return out


def test_equals_brute_force_on_awkward_texts(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "é", "Word", "x,", "longer-word"]
    passages = [[rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(rng.choice([9, 10, 14, 35]))] for _ in range(6)]
    rows = []
    for i in range(120):
        ws = []
        for _ in range(rng.randrange(6)):
            ws += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(vocabulary) + str(rng.randrange(900)) for _ in range(rng.randrange(20))]
        rows.append((i * 3 - 50, rng.choice([" ", "\n", "\t \x0b", "  "]).join(ws)))
    rows += [(900, None), (901, ""), (902, " \n "), (903, rows[5][1]), (904, "same " * 300), (905, "same " * 11)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in rows], "doc_id long, text string, part int, bucket string")
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in remove_repeated_passages(docs, window=10).collect()}
    assert got == by_brute_force(rows, 10)
    assert sum(v[1] for v in got.values()) > 300


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
