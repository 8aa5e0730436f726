"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from shelfmetrics.llm.near_duplicates import near_duplicate_groups


def by_brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(ws[k : k + size]) for k in range(max(1, len(ws) - size + 1))} if ws else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] < label[b] and sets[a] and sets[b]:
                    common = len(sets[a] & sets[b])
                    if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                        label[b], changed = label[a], True
    return {i: (len(s), label[i]) for i, s in sets.items()}


def awkward_rows():
    rng = random.Random(11)
    rows = []
    for group in range(14):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 12, 60, 150]))]
        for _ in range(rng.choice([1, 2, 5, 12])):
            own = list(base)
            for _ in range(rng.randrange(5)):
                own[rng.randrange(len(own))] = f"X{rng.randrange(5000)}"
            rows.append(rng.choice([" ", "\n"]).join(own))
    rows += [None, "", " \t ", None, "one", "ONE", "two words", "É a b c d", "é a b c d", rows[3].upper(), rows[3]]
    rng.shuffle(rows)
    return [(k * 5 - 40, t) for k, t in enumerate(rows)]


@pytest.mark.parametrize("limits", [{}, {"node_size": 3, "task_shingles": 300}])
def test_equals_brute_force(spark, limits):
    rows = awkward_rows()
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], "doc_id long, text string, node string, cluster int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs, 4, 80, **limits).collect()}
    assert got == by_brute_force(rows, 4, 80)


@pytest.mark.parametrize("limits", [{}, {"task_shingles": 20_000}])
def test_a_large_group_of_near_copies_equals_brute_force(spark, limits):
    rng = random.Random(5)
    base, rows = [f"w{k}" for k in range(60)], []
    for k in range(700):
        own = list(base)
        for _ in range(rng.randrange(4)):
            own[rng.randrange(60)] = f"x{rng.randrange(900)}"
        rows.append((k, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs, 4, 80, node_size=50, **limits).collect()}
    assert got == by_brute_force(rows, 4, 80)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
