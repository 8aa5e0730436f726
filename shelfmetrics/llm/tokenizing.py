"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from operator import attrgetter

# Words remembered by one Python worker, about 200 bytes each.
REMEMBERED_WORDS = 600_000

# White space beside a space or a line break may be merged with it by a tokenizer, so a text
# is cut only at single ones between two other characters. A line break stays with its word.
_CUTS = re.compile(r"(?<=\S) (?=\S)|(?<=\S)(?=\n\S)")
# Letters, then perhaps something that starts with ASCII punctuation: tokenizers part them there.
_PARTS = re.compile(r"(\n?)([^\W\d_]+)((?:[!-/:-@\[-`{-~].*)?)", re.DOTALL)
# Latin letters that stay one letter when lowered.
_LATIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ſ]+")
# Texts of these characters alone are lowered as a whole just as a tokenizer lowers them.
_OTHERS = re.compile(r"[^\x00-įı-ſ\u2000-\u206f]")
# Python's ``split`` takes these control characters for white space, tokenizers do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_TOKEN_ID = attrgetter("id")


class _Words(dict):
    """Ids of words; those of a word not yet there are learnt when it is looked up."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self._learn = learn

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._learn(word)
        return ids


class WordwiseEncoder:
    """Encodes texts with a tokenizer file, word by word.

    The byte-level and word-level BPE tokenizers never join characters across a
    single space or line break, and a space belongs to the word after it. A text is
    thus the sequence of its first word and further words with what parts them from
    the one before, and each may be looked up where it was seen before. Punctuation
    after a word is looked up by itself, since a word occurs with several endings.
    Where the tokenizer ignores case or white space, so does the lookup.
    The ids are those of a plain call for the whole text, which also knows special
    tokens by their names.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._known = _Words(self._learn)  # words after a space, and after a line break with it
        self._endings = _Words(self._ids)
        self._starts = _Words(self._ids)  # words without a space before them
        # How the model sees a word of letters that follows a space.
        normalizer = self._tokenizer.normalizer
        normal = normalizer.normalize_str(" A") if normalizer else " A"
        seen = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._mark = seen(normal)[-1][0][:-1]
        self._lowers = normal.endswith("a")
        self._model = self._tokenizer.model
        self._letters = {c: seen(chr(c))[0][0] for c in range(0xC0, 0x180) if _LATIN.fullmatch(chr(c))}
        self._break = self._ids("\n")
        self._names = [str(t).lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._drops_space = not self._mark and not any(self._ids(c) for c in map(chr, range(0x3001)) if c.isspace() and c not in _SEPARATORS)

    def _ids(self, piece: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids).tobytes()

    def _learn(self, piece: str) -> bytes:
        """The ids of a word that follows a space or starts with a line break."""
        if piece.isalpha():
            return self._word(piece, " ", self._known)
        parts = _PARTS.fullmatch(piece)
        if parts is None:
            return self._ids(piece if piece[0] == "\n" else " " + piece)
        line, word, ending = parts.groups()
        if line:
            ids = self._break + (self._starts.get(word) or self._word(word, "", self._starts))
        else:
            ids = self._known[word]
        return ids + self._endings[ending] if ending else ids

    def _word(self, word: str, before: str, known: dict[str, bytes]) -> bytes:
        """The ids of a word of letters; Latin ones go straight to the model, once for all spellings that it lowers."""
        plain = word.isascii()
        if plain or _LATIN.fullmatch(word):
            base = word.lower() if self._lowers else word
            ids = known.get(base) if base != word else None
            if ids is None:
                seen = base if plain else base.translate(self._letters)
                ids = known[base] = array("I", map(_TOKEN_ID, self._model.tokenize(self._mark + seen if before else seen))).tobytes()
        else:
            ids = self._ids(before + word)
        known[word] = ids
        return ids

    def _lowered(self, text: str) -> str:
        """The text in lower case, or as it is where that could change its ids."""
        if not text.isascii() and _OTHERS.search(text):
            return text
        lowered = text.lower()
        return text if any(name in lowered for name in self._names) else lowered

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self._lowers:
            text = self._lowered(text)
        if self._drops_space and not any(c in text for c in _SEPARATORS):
            parts = ["", *text.split()]
        elif " ".join(text.split()) == text.replace("\n", " "):
            parts = text.replace("\n", " \n").split(" ")
        else:
            parts = _CUTS.split(text)
        for known, most in ((self._known, REMEMBERED_WORDS), (self._endings, REMEMBERED_WORDS // 10), (self._starts, REMEMBERED_WORDS // 10)):
            if len(known) > most:
                known.clear()
        return self._starts[parts[0]] + b"".join(map(self._known.__getitem__, parts[1:]))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordwiseEncoder:
    """One encoder per file and Python worker, kept between tasks."""
    return WordwiseEncoder(path)
