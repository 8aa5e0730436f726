"""Benchmark passages in documents against a plain search for every window."""

import random
import re

from shelfmetrics.llm.decontamination import contamination


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(rows, items, window):
    out = {}
    for i, text in rows:
        ws, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(window, len(p))
            for a in range(len(p) - n + 1) if p else []:
                for k in range(len(ws) - n + 1):
                    if ws[k : k + n] == p[a : a + n]:
                        hit.update(range(k, k + n))
                        found.add(item)
        out[i] = (len(ws), len(hit), sorted(map(str, found)))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(2)
    pool = ["the", "of", "Élan", "élan", "x1", "STRASSE", "straße", "a"] + [f"w{k}" for k in range(30)]
    items = [(k, " ".join(rng.choice(pool) for _ in range(n))) for k, n in enumerate([6, 7, 9, 20, 5, 4, 3, 2, 1, 30, 8])]
    items += [(50, None), (51, "--"), (10, items[3][1]), (100, items[3][1]), (52, "the of the of the of the")]
    rows = []
    for i in range(90):
        ws = [rng.choice(pool) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            p = split(rng.choice(items)[1])
            a = rng.randrange(len(p) + 1)
            ws += [x.upper() if x.isascii() else x for x in p[a : a + rng.randrange(12)]]
        rows.append((i, rng.choice([" ", ", ", "\n-", "_"]).join(ws)))
    rows += [(200, None), (201, ""), (202, "the of " * 30), (203, " . ")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, place int, shingle string")
    benchmark = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, length int")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in contamination(docs, benchmark, 6).collect()}
    want = by_brute_force(rows, items, 6)
    assert got == want
    assert sum(v[1] > 0 for v in want.values()) > 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, none).collect()] == [(1, 3, 0, [])]
    assert contamination(docs.limit(0), spark.createDataFrame([(1, "a b c")], "item_id long, text string")).count() == 0
