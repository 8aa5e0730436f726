"""What the text queries and the whole pipeline return, against plain versions. All texts, names and numbers are made up for the test."""

import math
import os
import random
import re
import tempfile
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfmetrics.llm import queries
from tests.llm.test_near_duplicates import by_brute_force

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PRIVATE = "Write to jo.doe+x@mail.example.org or +49 (30) 1234-5678, host 10.0.255.1 not 10.0.256.1, card 4111 1111 1111 1111, not 4111 1111 1111 1112."


def digest(text):
    return sha256(text.encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tables(spark):
    """A folder of small tables, the documents' texts by id, the toxic ids and the benchmark items."""
    rng = random.Random(7)

    def prose(n, syllables=("ba", "ko", "li", "te", "mu", "sa")):
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(2, 5))) for _ in range(n))

    texts, toxic = {}, set()
    for i in range(300):
        ws = prose(60).split()
        if i % 5 == 2:
            toxic.add(i)
            for _ in range(4):
                ws.insert(rng.randrange(len(ws)), rng.choice(["vilezor", "Grubnak"]))
        texts[i] = " ".join(ws)
    items, shared = {1: prose(30), 2: "Ba ko li!", 3: None, 4: ""}, prose(70)
    changed = texts[10].split()
    changed[30] = "other"
    texts |= {
        400: texts[10], 401: " ".join(changed), 402: texts[11].upper(), 403: prose(20) + " " + " ".join(items[1].split()[5:20]) + ". " + prose(20),
        404: prose(10) + " BA, ko-li " + prose(10), 405: PRIVATE, 406: prose(15) + "\n" + shared, 407: shared + " " + prose(15), 408: None, 409: "", 410: " \n ",
        411: prose(6000), 412: "日本語 テキスト é", 413: "12 345!",
    }
    folder = tempfile.mkdtemp(prefix="shelfmetrics-texts-")
    rows = [(i, t, None if i % 50 == 1 else "xy"[i % 2], "s", len(t or ""), i) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i not in toxic), int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, toxic, items


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeated_passages(spark, tables):
    folder, texts, _, _ = tables
    first, want = {}, {}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i in sorted(texts):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    for i, ws in words.items():
        gone = {j for k in range(len(ws) - 49) if first[tuple(ws[k : k + 50])] < i for j in range(k, k + 50)}
        want[i] = (len(ws), len(gone), digest(" ".join(w for j, w in enumerate(ws) if j not in gone)))
    got = by_id(queries.repeated_passages(spark, folder))
    assert {i: tuple(r)[1:4] for i, r in got.items()} == want
    assert want[400][1] == 60 and want[407][1] == 70


def test_toxicity_scores_ignore_held_out_labels(spark, tables):
    folder, texts, toxic, _ = tables
    got = by_id(queries.toxicity_scores(spark, folder))
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 0}
    assert {i for i, r in got.items() if r["held_out"]} == held_out and got.keys() == texts.keys()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got.values())
    assert {i for i, r in got.items() if r["predicted"]} == toxic
    other = tempfile.mkdtemp(prefix="shelfmetrics-texts-")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{other}/documents.parquet")
    turned = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    spark.read.parquet(f"{folder}/labels.parquet").withColumn("toxic", turned).write.parquet(f"{other}/labels.parquet")
    assert {i: r["score"] for i, r in by_id(queries.toxicity_scores(spark, other)).items()} == {i: r["score"] for i, r in got.items()}


def test_personal_data(spark, tables):
    got = by_id(queries.personal_data(spark, tables[0]))
    row = got[405]
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (1, 1, 1, 1)
    found = [("email", "jo.doe+x@mail.example.org"), ("ip", "10.0.255.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678")]
    spans = ",".join(f"{kind}:{PRIVATE.index(s)}:{PRIVATE.index(s) + len(s)}" for kind, s in found)
    assert row["base_sha256"] == digest(spans) and set(spans.split(",")) <= set(row["spans"].split(","))
    assert all(r["base_sha256"] == digest("") and r["spans"] == "" for i, r in got.items() if i != 405)


def test_near_duplicates(spark, tables):
    folder, texts, _, _ = tables
    got = by_id(queries.near_duplicates(spark, folder))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == by_brute_force(list(texts.items()), 4, 80)
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items()) and not got[401]["kept"]


def test_benchmark_contamination(spark, tables):
    folder, texts, _, items = tables
    windows = defaultdict(set)
    for item, text in items.items():
        ws = PLAIN_WORD.findall(lowered(text))
        for k in range(max(1, len(ws) - 9) if ws else 0):
            windows[tuple(ws[k : k + 10])].add(item)
    want = {}
    for i, text in texts.items():
        ws, hit, found = PLAIN_WORD.findall(lowered(text)), set(), set()
        for window, of in windows.items():
            for k in range(len(ws) - len(window) + 1):
                if tuple(ws[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= of
        want[i] = (len(ws), len(hit), len(found), digest(",".join(sorted(map(str, found)))), bool(hit))
    got = by_id(queries.benchmark_contamination(spark, folder))
    assert {i: tuple(r)[1:6] for i, r in got.items()} == want
    assert want[403][4] and want[404][4]


def test_nearest_embeddings(spark):
    rng = random.Random(8)
    vectors = {i: [rng.choice([-0.5, 0.25, 1.0, 0.001]) for _ in range(4)] for i in range(160)}
    vectors |= {200: None, 250: [1.0, None, 0.0, 0.0], 201: [float("nan"), 0.0, 0.0, 0.0], 202: [float("inf"), 0.0, 0.0, 0.0]}
    folder = tempfile.mkdtemp(prefix="shelfmetrics-vectors-")
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items() if i < 200}
    want = set()
    for q in (0, 50, 100, 150):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)}
    assert {tuple(r)[:4] for r in queries.nearest_embeddings(spark, folder).select("query_id", "rank", "vec_id", "score").collect()} == want


def test_document_languages(spark, tables):
    folder, texts, _, _ = tables
    got = by_id(queries.document_languages(spark, folder))
    assert {i for i, r in got.items() if r["held_out"]} == {i for i in texts if zlib.crc32(str(i).encode()) % 4 == 2}
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == {408, 409, 410, 413}
    assert {r["lang_pred"] for r in got.values()} <= {"x", "y", "und"} and all(0 <= r["score"] <= 1 for r in got.values())


def test_text_quality(spark, tables):
    folder, texts, _, _ = tables
    got = by_id(queries.text_quality(spark, folder))
    assert got.keys() == texts.keys()
    assert not any(got[i]["keep"] for i in (408, 409, 410, 412)) and sum(got[i]["keep"] for i in range(300)) > 200


def encoded(name, text):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(queries.tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids + [2]


def crc(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_token_sequences(spark, tables):
    folder, texts, _, _ = tables
    some, start, want = dict(sorted(texts.items())), 0, {}
    encoded("word_bpe_49k.json", "")
    tokenizer = Tokenizer.from_file(queries.tokenizer_path("word_bpe_49k.json"))
    for i, text in some.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want[i] = (start, len(ids), crc(ids))
        start += len(ids)
    assert {i: tuple(r)[1:4] for i, r in by_id(queries.token_sequences(spark, folder)).items()} == want


def test_pipeline_keeps_clean_documents_whole(spark, tables):
    """Toxic, copied and leaked documents go, personal data is masked, and all else is packed."""
    folder, texts, toxic, _ = tables
    encoded("byte_bpe_50k.json", "")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        # A stage also takes an empty table, and leaves columns it does not know as they are.
        assert stage(spark, docs.limit(0), folder).count() == 0
        assert stage(spark, docs, folder).columns == docs.columns
    left = texts.keys() - toxic - {400, 401, 402, 403, 404}
    tokenizer, pieces, sequences = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json")), defaultdict(list), defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == left
    for i in left - {405}:
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        for r in pieces[i]:
            assert r["ids_crc32"] == crc(ids[r["start"] : r["start"] + r["length"]])
        assert sum(r["length"] for r in pieces[i]) == len(ids)
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *places], places)) and sum(n for _, n in places) <= 1024
    masked = corpus_pipeline.mask_private(spark, docs.where("doc_id = 405"), folder).first()
    assert not re.search(r"jo\.doe|10\.0\.255|4111 1111 1111 1111|1234-5678", masked["text"]) and masked["n_chars"] == len(masked["text"])
