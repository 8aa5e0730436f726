"""Anchor expansion against whole-text patterns. All names and numbers are made up for the test."""

import random
import re
import time

from shelfmetrics.llm.personal_data import find_personal_data, mask_personal_data, masked, passes_luhn, spans_of

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_patterns(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and passes_luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            out.append((kind, m.start(), m.end()))
    return out


def test_base_kinds_equal_patterns_on_random_texts():
    rng = random.Random(4)
    pieces = ["a", "B.c", "@", "x@y.zz", ".", "-", "+", " ", "(", ")", "1", "23", "255", "256", "4111 1111 1111 1111", "10.0.0.1", "+1 (555) 010-9999", "é", "\n", "_%", "0000"]
    found = 0
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(25)))
        want = by_patterns(text)
        assert [s for s in spans_of(text) if s[0] in PATTERNS] == want, text
        found += len(want)
    assert found > 10000


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_added_kinds_and_masking():
    text = "See ftp://bob:pw@files.example.org/x and account no. DE1234567 or https://example.org/"
    assert [(k, text[a:b]) for k, a, b in spans_of(text) if k in ("url", "account")] == [("url", "ftp://bob:pw@files.example.org/x"), ("account", "DE1234567")]
    assert masked("Mail é bob@example.org now, +1 555 010 9999.") == "Mail é [EMAIL] now, [PHONE]."


def test_written_forms_of_account_numbers():
    forms = {
        "IBAN DE89 3704 0044 0532 0130 00 AND MORE": "DE89 3704 0044 0532 0130 00",
        "iban: gb82-west-1234-5698-7654-32.": "gb82-west-1234-5698-7654-32",
        "IBAN No. NO9386011117947": "NO9386011117947",
        "Account No. 12345678": "12345678",
        "ACCOUNT NUMBER: 12345678": "12345678",
        "Passport Id #X1234567": "X1234567",
        "token my-token: 12345678": "12345678",
        "IBAN DE88 3704 0044 0532 0130 00": None,  # wrong check digits
        "IBAN DE89 3704 0044 0532 0130": None,  # too short
    }
    for text, want in forms.items():
        assert [text[a:b] for k, a, b in spans_of(text) if k == "account"] == [want] * (want is not None), text


def test_secrets_are_read_to_their_end():
    """All of these are made up."""
    kept = {
        "password: ab12345_cd98765/efg now": "password: [ACCOUNT] now",
        "token=ghp_a1b2c3d4e5f6": "token=[ACCOUNT]",
        "Token: eyJhbGciOi.eyJzdWIiOiIx.c2ln-bmF0, next": "Token: [ACCOUNT], next",
        "{'password': 'swordfish'}": "{'password': '[ACCOUNT]'}",
        "Password: swordfish\nUser: x": "Password: [ACCOUNT]\nUser: x",
        "account: A1-234_567/8.": "account: [ACCOUNT].",
    }
    for text, want in kept.items():
        assert masked(text) == want
    for prose in ("Your password protects you.", "password: please enter yours here", "The token economy", "tokens: several kinds of them", "account: see below", "Passwords should be long", "token: well-known words"):
        assert masked(prose) == prose


def test_long_secrets_are_masked_whole():
    secret = "a1b2c3d4" * 5000
    assert masked(f"token {secret} end") == "token [ACCOUNT] end"
    assert masked(f"see ftp://bob:{secret}@files.example.org/x now") == "see [URL] now"


def test_time_grows_with_length_only():
    for piece in ("-tokenx", "token ", "x://", "x://a", "token=", " "):
        start = time.process_time()
        spans_of("token" + piece * 100_000 + ".")
        assert time.process_time() - start < 5, piece


def test_tables_with_nulls_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, "s"), (2, "", None), (3, "a@b.cd " * 5000, "s")], "doc_id long, text string, spans string")
    got = {r["doc_id"]: len(r["spans"]) for r in find_personal_data(docs).collect()}
    assert got == {1: 0, 2: 0, 3: 5000}
    hidden = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert hidden == {1: None, 2: "", 3: "[EMAIL] " * 5000}
    assert find_personal_data(docs.limit(0)).count() == 0
