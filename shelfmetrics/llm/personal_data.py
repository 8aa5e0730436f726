"""Personal data in texts, found by expanding anchors.

One pass of an Aho-Corasick automaton over a text finds the anchors: at-signs,
plus signs, digits, address schemes and words that announce an identifier. A local
parser then expands each anchor to the boundaries of what it may belong to and
validates it. Parsers look at the surroundings of an anchor only, and skip anchors
inside what they have already read, so a text is read about once however long it is.

Kinds of spans:

``email``, ``ip``, ``card`` (16 to 19 digits with a valid check digit), ``phone``
(international form, 8 to 15 digits), ``url`` (addresses that carry a user name) and
``account`` (identifiers after words such as "account" or "token").
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "url", "account")
# Words that announce an identifier.
CUES = ("account", "acct", "iban", "passport", "password", "ssn", "token")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WITH_USER = re.compile(r"://[^\s/@\"'<>]++@[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s\"'<>]*)?")
# What may stand between the word that announces an identifier and the identifier.
_BETWEEN = r"(?![A-Za-z])[\"']?+(?:[ \t]++(?i:no|number|id)\b\.?)?[ \t]*+(?P<sign>[:=#]?+)[ \t]*+(?P<quote>[\"']?+)"
_IDENTIFIER = re.compile(_BETWEEN + r"(?P<value>[^\s\"'<>:=#][^\s\"'<>]*+)")
_LEAST_IDENTIFIER = 6
_CLOSING = ".,;:!?)]}"
# What tells a secret without many digits from a word of prose.
_UNLIKE_WORDS = re.compile("[0-9_=$@!%&*+]|[a-z][A-Z]")
_LINE_END = re.compile(r"[ \t]*+(?:[\r\n]|\Z)")
_IBAN = re.compile(_BETWEEN + "(?P<value>[A-Za-z]{2}[0-9]{2}(?:[ \u00a0-]?[A-Za-z0-9]){11,30})")  # 34 characters at most by the standard
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards: every second digit from the right is doubled."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iban_after(text: str, at: int) -> tuple[int, int] | None:
    """Place of the international account number that a cue ending at ``at`` announces, in groups or in one piece."""
    if not (found := _IBAN.match(text, at)):
        return None
    places = [k for k in range(*found.span("value")) if text[k].isalnum()]
    length = _IBAN_LENGTHS.get(found["value"][:2].upper(), 0)
    if not 0 < length <= len(places) or text[places[length - 1] + 1 : places[length - 1] + 2].isalnum():
        return None
    number = "".join(text[k] for k in places[:length])
    if int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 != 1:
        return None
    return places[0], places[length - 1] + 1


def _identifies(text: str, cue: str, found: re.Match, value: str) -> bool:
    """Whether what follows a cue is an identifier rather than prose.

    Five digits always make one. Passwords and tokens may do without: then they are
    assigned, quoted, alone on the rest of their line, or unlike a word.
    """
    if len(value) < _LEAST_IDENTIFIER:
        return False
    if sum(map(str.isdigit, value)) >= 5:
        return True
    if cue not in ("password", "token"):
        return False
    if found["sign"] == "=" or found["quote"]:
        return True
    return found["sign"] == ":" and bool(_UNLIKE_WORDS.search(value) or _LINE_END.match(text, found.end()))


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for anchor in ["@", "+", "://", *"0123456789"]:
        automaton.add_word(anchor, (anchor if not anchor.isdigit() else "0", len(anchor)))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, ("cue", len(form)))
    automaton.make_automaton()
    return automaton


def spans_of(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and then place; a kind's spans never overlap."""
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # up to where each kind's parser has read

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    for last, (anchor, size) in _anchors().iter(text):
        at = last - size + 1
        if anchor == "0":
            if at >= done["ip"]:
                run = _DOTTED.match(text, at)
                parts = list(re.finditer("[0-9]+", run[0])) if "." in run[0] else []
                for k in range(0, len(parts) - 3, 4):
                    four = parts[k : k + 4]
                    small = all(len(p[0].lstrip("0")) <= 3 and int(p[0].lstrip("0") or 0) <= 255 for p in four)
                    add("ip", at + four[0].start(), at + four[3].end(), small)
                done["ip"] = run.end()
            if at >= done["card"]:
                if run := _GROUPED.match(text, at):
                    digits = run[0].replace(" ", "").replace("-", "")
                    add("card", at, run.end(), 16 <= len(digits) <= 19 and passes_luhn(digits))
                else:
                    done["card"] = at + 1
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                add("email", start, domain.end())
        elif anchor == "+":
            if at >= done["phone"] and (run := _PHONE.match(text, at)):
                add("phone", at, run.end(), 8 <= sum(map(str.isdigit, run[0])) <= 15)
        elif anchor == "://":
            start = at
            while start > done["url"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (rest := _WITH_USER.match(text, at)):
                add("url", start, rest.end())
        elif last + 1 >= done["account"] and not text[at - 1 : at].isalnum():  # a cue may end what was read, as in "my-token: ..."
            if iban := _iban_after(text, last + 1):
                add("account", *iban)
            elif rest := _IDENTIFIER.match(text, last + 1):
                value, start = rest["value"].rstrip(_CLOSING), rest.start("value")
                add("account", start, start + len(value), _identifies(text, text[at : last + 1].lower(), rest, value))
    return [span for kind in KINDS for span in found[kind]]


def masked(text: str) -> str:
    """The text with each span replaced by its kind in brackets; the earliest span wins where some overlap."""
    out, at = [], 0
    for kind, start, end in sorted(spans_of(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += text[at:start], f"[{kind.upper()}]"
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


_SPAN_TYPE = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


@F.arrow_udf(T.ArrayType(_SPAN_TYPE))
def _find(text: pa.Array) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans_of(t.as_py() or "")] for t in text], _SPANS)


@F.arrow_udf(T.StringType())
def _mask(text: pa.Array) -> pa.Array:
    return pa.array([None if not t.is_valid else masked(t.as_py()) for t in text], pa.string())


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each document; null and empty texts have none."""
    return documents.select("doc_id", _find("text").alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind; null stays null."""
    return documents.withColumn("text", _mask("text"))
