"""Periodic runs against a search of all periods at all positions."""

import hashlib
import random
import re

import pytest

from shelfmetrics.llm.periodic_runs import collapse_runs, lyndon_lengths, run_digests, runs_of

TEXTS = [
    None, "", " \t\n ", "one", "a b c " * 4, "a " * 11, "a " * 12, "x " + "go on and " * 5 + "go out", "loop\n" * 500,
    "a b a b a b a b a b a b c a b a b a b a b a b a b", "é x ö " * 7, "never the same words in this one text of more than twelve words",
    ("p q r s t u v w " * 2 + "p q ") * 3, "k l m n o p k l m n o p", "k l m n o p k l m n o", ("ab " * 40 + "c ") * 3,
]


def by_all_periods(items, least):
    """Every period at every position; a stretch whose period is a multiple of a smaller one is no run of its own."""
    n, found = len(items), []
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and items[end] == items[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, 2 * period) and not any(s <= start and start + length <= s + n_ and q < period for s, n_, q in found):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def longest_lyndon(items, i):
    return max(n for n in range(1, len(items) - i + 1) if all(items[i : i + n] < items[i + k : i + n] for k in range(1, n)))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_lyndon_lengths_equal_their_definition(letters):
    rng = random.Random(letters)
    for _ in range(150):
        items = [rng.randrange(letters) for _ in range(rng.randint(1, 24))]
        ranks = {x: i for i, x in enumerate(sorted(set(items)))}
        assert lyndon_lengths([ranks[x] for x in items]) == [longest_lyndon(items, i) for i in range(len(items))]


@pytest.mark.parametrize("letters", [2, 3, 5])
def test_runs_equal_a_search_of_all_periods(letters):
    rng = random.Random(letters)
    for _ in range(300):
        items = [rng.randrange(letters) for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.5:
            at, period = rng.randrange(len(items) + 1), rng.randint(1, 9)
            items[at:at] = ([rng.randrange(letters) for _ in range(period)] * 9)[: rng.randint(1, 9 * period)]
        for least in (2, 5, 12):
            assert runs_of(items, least) == by_all_periods(items, least)


def test_long_sequences_without_order():
    # 0110 1001 ...: no part of it comes three times in a row, and hashes of its halves are easily equal
    items = [bin(i).count("1") % 2 for i in range(4096)]
    assert all(length < 3 * period for _, length, period in runs_of(items, 2))
    assert runs_of(["w"] * 50_000, 12) == [(0, 50_000, 1)]


def test_documents_keep_one_period_of_each_run(spark):
    rows = [(i, text, "x", 5) for i, text in enumerate(TEXTS)]
    rows.append((len(TEXTS), TEXTS[7], None, None))
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    found = {r["doc_id"]: r for r in collapse_runs(documents).collect()}
    digests = {r["doc_id"]: r for r in run_digests(documents).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        items = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = by_all_periods(items, 12)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(items) if i not in dropped)
        got, digest = found[doc_id], digests[doc_id]
        assert (got["n_words"], [tuple(r) for r in got["runs"]], got["text"]) == (len(items), runs, kept)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        milli = 1000 * longest[1] // longest[2] if runs else None
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        shas = [hashlib.sha256(x.encode()).hexdigest() for x in (listed, kept)]
        assert list(digest) == [doc_id, len(runs), *longest, milli, *shas]


def test_empty_table(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
