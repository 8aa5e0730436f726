"""Archives: exact round trips, and what is left of damaged ones."""

import gzip
import hashlib
import random

import pytest

from shelfmetrics.llm.web_archives import read_archives, record_bytes, salvage, write_archives
from shelfmetrics.session import work_dir

LONG = "<p>The same page at two addresses.</p>" * 5
PAGES = [
    (7, "http://a.example/", LONG), (3, "http://b.example/ü?q=a b\r\nX: y", LONG), (9, None, LONG), (1, "http://c.example/", "short"), (2, "", "short"),
    (4, "http://d.example/", None), (5, "http://e.example/", ""), (6, "http://f.example/", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 9),
    (8, "http://g.example/", "é\x00\x1f日本" * 50_000), (-2, "x", "\x1f\x08" * 60), (3, "again", LONG),
]


@pytest.mark.parametrize("compressed, size", [(True, 1 << 20), (True, 1), (False, 1 << 20), (False, 1)])
def test_pages_read_back_exactly(spark, compressed, size):
    pages = spark.createDataFrame([(*p, "x", 1) for p in PAGES], "page_id int, url string, html string, payload string, digest int").repartition(3)
    path, gaps = work_dir(spark, "archives"), work_dir(spark, "gaps")
    write_archives(pages, path, compressed, archive_bytes=size)
    got = read_archives(spark, path, gaps).collect()
    assert spark.read.parquet(gaps).count() == 0
    want = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        refers_to = "<urn:x-page:3>" if html == LONG and page_id != 3 else None
        want.append((f"<urn:x-page:{page_id}>", "revisit" if refers_to else "response", refers_to, len(payload), hashlib.sha256(payload).hexdigest(), b"" if refers_to else payload))
    columns = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    assert sorted(tuple(bytes(r[c]) if c == "payload" else r[c] for c in columns) for r in got) == sorted(want, key=lambda r: (r[0], r[1]))
    assert {r["record_id"]: r["url"] for r in got if "b.ex" in (r["url"] or "")} == {"<urn:x-page:3>": "http://b.example/ü?q=a%20b%0D%0AX:%20y"}


def members(compressed):
    """Records whose content is made up for this test, and some of which look like archives themselves."""
    texts = [f"page {i} ".encode() * (40 * i + 1) for i in range(12)]
    texts[5] = record_bytes(99, None, b"inner", hashlib.sha256(b"inner").hexdigest(), None, "2020-01-01T00:00:00Z")
    plain = [record_bytes(i, f"u{i}", t, hashlib.sha256(t).hexdigest(), None, "2020-01-01T00:00:00Z") for i, t in enumerate(texts)]
    return [gzip.compress(p) for p in plain] if compressed else plain


def ids(found):
    return [int(r.headers["warc-record-id"][12:-1]) for _, _, r in found if not isinstance(r, str)]


def gaps(found):
    return [(start, end) for start, end, r in found if isinstance(r, str)]


@pytest.mark.parametrize("compressed", [True, False])
def test_records_after_damage_are_recovered(compressed):
    parts = members(compressed)
    starts = [sum(map(len, parts[:i])) for i in range(13)]
    data = b"".join(parts)
    assert ids(salvage(data)) == list(range(12)) and not gaps(salvage(data))

    flipped = bytearray(data)  # deliberately corrupted: one byte in the content of record 5, one in that of record 9
    for i in (5, 9):
        flipped[starts[i + 1] - 12] ^= 0xFF
    found = list(salvage(bytes(flipped)))
    assert ids(found) == [i for i in range(12) if i not in (5, 9)]
    assert gaps(found) == [(starts[5], starts[6]), (starts[9], starts[10])]

    cut = data[: starts[2]] + data[starts[2] + 30 : starts[7]] + b"\0" * 100 + data[starts[7] : -20]  # deliberately corrupted
    found = list(salvage(cut))
    assert ids(found) == [0, 1, 3, 4, 5, 6, 7, 8, 9, 10]
    assert gaps(found) == [(starts[2], starts[3] - 30), (starts[7] - 30, starts[7] + 70), (starts[11] + 70, len(cut))]


@pytest.mark.parametrize("compressed", [True, False])
def test_all_bytes_are_accounted_for(compressed):
    data, rng = b"".join(members(compressed)), random.Random(4)
    for _ in range(60):  # deliberately corrupted at random places
        broken = bytearray(data)
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(broken))
            broken[at : at + rng.choice([0, 1, 1, 50])] = rng.randbytes(rng.choice([0, 1, 20]))
        found = list(salvage(bytes(broken)))
        assert [s for s, _, _ in found[1:]] == [e for _, e, _ in found[:-1]]
        assert (found[0][0], found[-1][1]) == (0, len(broken))
        assert sum(not isinstance(r, str) for _, _, r in found) >= 12 - 8


def test_several_records_in_one_member_and_other_digests():
    one = b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Block-Digest: sha1:VVXGKG4S4A4QFPGHCFOBHDCSGRFL6MRF\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    found = [r for _, _, r in salvage(gzip.compress(one.replace(b"sha1:", b"other:") * 3))]
    assert [r.payload for r in found] == [b"abc"] * 3
    assert gaps(salvage(one * 2)) == [(0, 2 * len(one))]
    assert not list(salvage(b""))


def test_empty_table(spark):
    path, log = work_dir(spark, "archives"), work_dir(spark, "gaps")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path, log).count() == 0 and spark.read.parquet(log).count() == 0
