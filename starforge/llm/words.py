"""Cutting texts into the words that a word-end byte-pair vocabulary merges within."""

from __future__ import annotations

import json
import re
import unicodedata

import regex

# Python's str.split() also cuts at these four separators, which are not white space in Unicode.
_FALSE_SPACE = re.compile("[\x1c-\x1f]")
_STOPS = tuple(".,;:!?")
_CHUNK = regex.compile(r"\P{White_Space}+")


def chunks(text: str) -> list[str]:
    """The pieces of ``text`` between Unicode white space."""
    return _CHUNK.findall(text) if _FALSE_SPACE.search(text) else text.split()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordMemo(dict):
    """Results per white-space chunk of text, built from the results of its words.

    A subclass says what one word, one special token and several words in a row
    give.  Words repeat heavily, so most lookups are plain dictionary hits.  At
    ``limit`` entries all are forgotten, which bounds the memory of a long-lived
    Python worker and never changes a result.
    """

    limit = 1_000_000
    longest = 100

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]))
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._word = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.read_model(spec["model"])

    def read_model(self, model: dict) -> None:
        """Take what the subclass needs from the vocabulary file's model."""

    def of_word(self, word: str):
        raise NotImplementedError

    def of_special(self, token: str):
        raise NotImplementedError

    def joined(self, parts: list):
        raise NotImplementedError

    def __missing__(self, chunk: str):
        if "<|" not in chunk:
            words = self._normal_words(chunk)
            value = self.of_word(chunk) if words == [chunk] else self.joined([self._of_normal(w) for w in words])
        else:
            parts, tokens = [], [*self._special.findall(chunk), None]
            for part, token in zip(self._special.split(chunk), tokens):
                parts += [self._of_normal(w) for w in self._normal_words(part)]
                parts += [self.of_special(token)] if token else []
            value = self.joined(parts)
        return self._kept(chunk, value)

    def _of_normal(self, word: str):
        found = self.get(word)
        return self._kept(word, self.of_word(word)) if found is None else found

    def _kept(self, text: str, value):
        if len(text) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[text] = value
        return value

    def _normal_words(self, part: str) -> list[str]:
        # Capital sigma lowers to the same letter everywhere, also at a word's end.
        lowered = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        if lowered.isalpha():
            return [lowered]
        if lowered[-1:] in _STOPS and lowered[:-1].isalpha():
            return [lowered[:-1], lowered[-1]]
        return self._word.findall(lowered)
