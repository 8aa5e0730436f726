"""Token files and packing: exact round trips and bounds on the sequences used."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfmetrics.llm.packing import pack_documents, packing_patterns
from shelfmetrics.llm.token_files import read_token_files, token_digests, write_token_files
from shelfmetrics.llm.tokenizing import WordwiseEncoder, encoder
from shelfmetrics.session import work_dir

TEXTS = [
    None, "", " ", "  ", "a", "Hello  world", "tabs\t and \n lines", "\n x", "x \n y   z ", "naïve café — ünïcode", "<|endoftext|> is text",
    "é ́x", "it's 'S fine 12345", "x\n \ny", "line\n ", "a <|endoftext|> b", "a<|endoftext|>b <|startoftext|>", " \u00a0 x \u2003y\x1cz \x1c a", "word " * 3000, "ends. ", "  b  c", "日本語 テキスト", "a \x00b",
]


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def plain_ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_any_text_has_the_ids_of_a_plain_call(name):
    path, rng = tokenizer_file(name), random.Random(7)
    pieces = [" ", " ", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "a", "Word", "IT'S", "don't", "\u00e9", "e\u0301", "ß", "12", "3.5", "...", "!?", "<|endoftext|>", "<|startoftext|>", "<|", "|>", "日本", "x_y", "-", "\x1c", "\x00", "😀"]
    plain = Tokenizer.from_file(path)
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(16)))
        assert np.frombuffer(encoder(path).encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_at_line_breaks_are_encoded_once(name):
    path, rng = tokenizer_file(name), random.Random(8)
    letters = [chr(c) for c in range(0xC0, 0x180)]
    words = ["".join(rng.choices(letters, k=4)) + end for end in ("", ".") for _ in range(30)]
    own, plain = WordwiseEncoder(path), Tokenizer.from_file(path)
    for a in words:
        text = " ".join(f"{a}\n{b}" for b in words)
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(own._known) <= 4 * len(words)  # not one for every pair of neighbours


def test_spellings_that_a_tokenizer_takes_as_equal_are_encoded_once():
    path = tokenizer_file("word_bpe_49k.json")
    own, plain = WordwiseEncoder(path), Tokenizer.from_file(path)
    for text in ("salted Évian", "SALTED ÉVIAN", "Évian\nSalted\nÉVIAN", "\tSaltED  évian "):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert set(own._known) == {"salted", "évian"}


@pytest.fixture
def documents(spark):
    order = random.Random(3).sample(range(len(TEXTS)), len(TEXTS))
    return spark.createDataFrame([(i * 7, TEXTS[i], None, "x") for i in order], "doc_id long, text string, start int, content string")


def test_token_files_read_back_exactly(spark, documents):
    path, tokenizer = work_dir(spark, "token_files"), tokenizer_file("word_bpe_49k.json")
    write_token_files(documents, path, tokenizer, end_id=2, length=16)
    got = {r["doc_id"]: r for r in read_token_files(spark, path).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = plain_ids(tokenizer, text)
        assert np.frombuffer(got[i * 7]["ids"], "<u4").tolist() == ids
        assert (got[i * 7]["start"], got[i * 7]["n_tokens"]) == (start, len(ids))
        start += len(ids)
    digests = {r["doc_id"]: r["ids_crc32"] for r in token_digests(spark, path).collect()}
    assert digests == {i: zlib.crc32(r["ids"]) for i, r in got.items()}
    for row in spark.read.format("binaryFile").load(path).collect():
        table = pa.ipc.open_file(row["content"]).read_all()
        assert table.schema.field("ids").type == pa.list_(pa.uint16(), 16)


def test_pieces_hold_all_tokens_without_gaps(spark, documents):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    rows = pack_documents(documents, tokenizer, end_id=2, capacity=64).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        ids, at = plain_ids(tokenizer, text), 0
        own = sorted(by_document[i * 7], key=lambda r: r["piece"])
        assert len(own) == -(-len(ids) // 64)
        for k, r in enumerate(own):
            assert (r["piece"], r["start"]) == (k, at)
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[at : at + r["length"]], "<u4").tobytes())
            at += r["length"]
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = work_dir(spark, "token_files")
    write_token_files(none, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert token_digests(spark, path).count() == 0
    assert pack_documents(none, tokenizer_file("byte_bpe_50k.json"), end_id=2).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_patterns_use_every_piece_and_waste_little(seed):
    rng = random.Random(seed)
    draw = [lambda: rng.randint(1, 1024), lambda: min(1024, int(rng.expovariate(1 / 300)) + 1), lambda: rng.choice([340, 341, 342, 700, 12])][seed % 3]
    counts = {}
    for _ in range(20000):
        n = draw()
        counts[n] = counts.get(n, 0) + 1
    patterns, used = packing_patterns(counts, 1024), {}
    for times, lengths in patterns:
        assert sum(lengths) <= 1024 and times > 0
        for n in lengths:
            used[n] = used.get(n, 0) + times
    assert used == counts
    if seed % 3 < 2:
        bound = max(-(-sum(n * k for n, k in counts.items()) // 1024), sum(k for n, k in counts.items() if n > 512))
        print(seed, sum(t for t, _ in patterns), bound, len(patterns))
        assert sum(t for t, _ in patterns) <= 1.01 * bound + 5
