"""Byte-pair encoding by dynamic programming over text prefixes.

A greedy merge encoder gives every prefix of a text exactly one last token: the only token
that ends there and does not merge with the last token of the prefix before it.  An
automaton over the vocabulary lists the tokens that end at each position, a pair test picks
the right one, and the stored last tokens answer two questions without encoding again: how
many tokens any prefix has, and which tokens the whole text has (by following them back).
The work is linear in the text, also for words of many thousand characters.

Encoders keep the results of words they have seen.  The stores are bounded and start afresh
when full, so a worker's memory does not grow with the corpus.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Callable, Iterable

import ahocorasick
import numpy as np
import regex
import sentencepiece

#: Entries that each of a store's two generations holds.
STORE_ENTRIES = 250_000
#: Words longer than this are encoded each time instead of being stored.
STORED_WORD_CHARS = 64
NEVER = float("inf")


class Store(dict):
    """A bounded store that computes what it lacks.

    When it is full its entries become the older generation, from which those still in use
    come back, and the generation before is forgotten.
    """

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= STORED_WORD_CHARS:
            if len(self) >= STORE_ENTRIES:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class PrefixTokens:
    """The last token of every prefix, for a vocabulary of strings whose characters are the symbols.

    ``rank(left, right)`` is the priority at which two neighbours merge (lower merges
    first, the leftmost of equals), or ``NEVER``.
    """

    def __init__(self, tokens: Iterable[str], rank: Callable[[str, str], float]):
        self.rank = rank
        self.automaton = ahocorasick.Automaton()
        for token in tokens:
            if len(token) > 1:
                self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.compatible = Store(self._compatible)

    def merged(self, symbols: list[str]) -> list[str]:
        """The greedy merges themselves, for the few symbols of one or two tokens."""
        while len(symbols) > 1:
            ranks = [self.rank(a, b) for a, b in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == NEVER:
                break
            i = ranks.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def _compatible(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbouring tokens stay as they are; an empty left one tests the right one alone."""
        left, right = pair
        return self.merged([*left, *right]) == [x for x in pair if x]

    def last_tokens(self, text: str) -> list[str]:
        """Item i is the last token of ``text[:i]``; item 0 is empty.

        A position where no longer token fits ends in its single symbol.
        """
        last, compatible = ["", *text], self.compatible
        for end, token in self.automaton.iter(text):
            if compatible[last[end + 1 - len(token)], token]:
                last[end + 1] = token
        return last

    def encode(self, text: str) -> list[str]:
        last, tokens, at = self.last_tokens(text), [], len(text)
        while at:
            tokens.append(last[at])
            at -= len(last[at])
        return tokens[::-1]


class PieceCounter:
    """Token counts of a sentencepiece BPE model, for whole texts and for every prefix."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        special = [self.model.is_control, self.model.is_unknown, self.model.is_byte]
        scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in ids if not any(f(i) for f in special)}
        if any(re.search("[^▁]▁", piece) for piece in scores):
            raise ValueError("the model has tokens that span words")
        self.known = scores.keys()
        self.byte_fallback = any(self.model.is_byte(i) for i in ids)
        self.tokens = PrefixTokens(scores, lambda a, b: -scores[a + b] if a + b in scores else NEVER)
        self.words = Store(lambda word: self.prefix_counts(word)[-1])

    def prefix_counts(self, word: str) -> list[int]:
        """Item i is the number of tokens of ``word[:i]``, for a normalised word."""
        counts, known = [0], self.known
        for end, token in enumerate(self.tokens.last_tokens(word)[1:], 1):
            one = token in known or not self.byte_fallback
            counts.append(counts[end - len(token)] + (1 if one else len(token.encode())))
        return counts

    def split(self, text: str) -> list[str]:
        """Normalised words, each with the spaces before it; no token spans two of them."""
        return re.findall("▁*[^▁]+|▁+", self.model.normalize(text))

    def count(self, text: str) -> int:
        return sum(map(self.words.__getitem__, self.split(text)))

    def longest_prefix(self, text: str, budget: int) -> int:
        """Characters of the longest prefix of ``text`` that has at most ``budget`` tokens."""
        words = self.split(text)
        if sum(map(len, words)) != len(text) + 1 and text:
            raise ValueError("the model's normalisation moves characters, so prefixes cannot be mapped back")
        chars = used = 0
        for word in words:
            n = self.words[word]
            if used + n > budget:
                chars += max(i for i, c in enumerate(self.prefix_counts(word)) if used + c <= budget)
                break
            chars, used = chars + len(word), used + n
        return max(0, chars - 1)


#: Unicode white space; str.split() also splits at the separators U+001C to U+001F, which are none.
WORD = re.compile("[^\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes with a ``tokenizers`` BPE file that marks word ends and drops white space.

    A word's last symbol carries the end mark; here it is one private character, so that
    every symbol is one character.
    """

    def __init__(self, model_file: str):
        with open(model_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or not model["end_of_word_suffix"]:
            raise ValueError("not a lower-casing BPE file with word ends")
        self.suffix = model["end_of_word_suffix"]
        self.bytes = byte_symbols()
        self.ends = {c: chr(0xE000 + i) for i, c in enumerate(self.bytes)}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        ranks = {tuple(map(self._symbols, pair)): i for i, pair in enumerate(model["merges"])}
        self.ids = {self._symbols(token): i for token, i in model["vocab"].items()}
        self.tokens = PrefixTokens(self.ids, lambda a, b: ranks.get((a, b), NEVER))
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.names = {i: token for token, i in (model["vocab"] | added).items()}
        self.added = added
        self.special = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.words, self.pieces = Store(self._word), Store(self._piece)

    def _symbols(self, token: str) -> str:
        if not token.endswith(self.suffix):
            return token
        token = token[: -len(self.suffix)]
        return token[:-1] + self.ends[token[-1]]

    def _word(self, word: str) -> bytes:
        """Ids of a word without white space, as little-endian 32-bit integers."""
        if self.special and self.special.search(word):
            parts = self.special.split(word)
            return b"".join(np.uint32(self.added[x]).tobytes() if x in self.added else self._plain(x) for x in parts)
        return self._plain(word)

    def _plain(self, word: str) -> bytes:
        # Lower case is taken character by character, so a final capital sigma is like any other.
        plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(plain)))

    def _piece(self, piece: str) -> bytes:
        symbols = piece if piece.isascii() and piece.isprintable() else "".join(self.bytes[b] for b in piece.encode())
        tokens = self.tokens.encode(symbols[:-1] + self.ends[symbols[-1]])
        return np.array([self.ids[t] for t in tokens], dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        words = WORD.findall(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def piece_counter(model_file: str) -> PieceCounter:
    """The worker's counter for a model file."""
    return PieceCounter(model_file)


@functools.lru_cache(maxsize=2)
def word_encoder(model_file: str) -> WordEncoder:
    """The worker's encoder for a model file."""
    return WordEncoder(model_file)
