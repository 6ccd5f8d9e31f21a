"""Byte-level BPE encoding and decoding in linear time.

Each byte of a word becomes the Latin-1 character of the same number, so that an
Aho-Corasick automaton can find the longest token at any place. Encoding takes
the longest token each time and steps back where it can't stand: a row of tokens
is what merging by rank gives exactly if no two neighbours would have merged
parts across their border. Answers for neighbours are remembered.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: where texts are cut into words that are encoded one by one (the pattern published with the rank files)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: strings (in each of two halves) and pairs of neighbours that a process remembers
REMEMBERED, REMEMBERED_PAIRS = 1 << 18, 1 << 18
#: longer strings are rare and aren't remembered
LONG = 64
#: characters whose ids are sent on together
GROUP = 1 << 20


class _Memory:
    """Answers by string. Once one half is full the other is forgotten, so frequent strings stay."""

    def __init__(self) -> None:
        self.new: dict[str, list[int]] = {}
        self.old: dict[str, list[int]] = {}

    def keep(self, key: str, ids: list[int]) -> list[int]:
        if len(key) <= LONG:
            if len(self.new) >= REMEMBERED:
                self.new, self.old = {}, self.new
            self.new[key] = ids
        return ids


class BytePairs:
    """Vocabulary of byte strings whose rank is both their id and the order of merges."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks some single bytes")
        self.ranks = ranks
        self.spelling = {rank: token for token, rank in ranks.items()}
        self.words = regex.compile(split).findall
        self.longest = max(map(len, ranks))
        self.automaton = ahocorasick.Automaton()
        #: the two parts whose merge gave each longer token
        self.halves: dict[int, tuple[int, int]] = {}
        for token, rank in ranks.items():
            parts = self.merge(token, 2)
            if len(parts) > 2:
                continue  # merging never gives it, so it only stands for a whole word
            if len(parts) == 2:
                if rank < max(parts):
                    raise ValueError("a token has a lower rank than its parts")
                self.halves[rank] = (parts[0], parts[1])
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.edge = lru_cache(None)(self._edge)
        self.fit = lru_cache(REMEMBERED_PAIRS)(self._fit)
        self.shorter = lru_cache(None)(self._shorter)
        self.sizes = [len(self.spelling.get(rank, b"")) for rank in range(max(self.spelling) + 1)]
        self.known = _Memory()

    def merge(self, data: bytes, stop: int = 1) -> list[int]:
        """Ranks after merging the neighbours of least rank until none merge or ``stop`` are left; for short strings."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > stop:
            joined = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            least = min(joined)
            if least == len(self.ranks):
                break
            i = joined.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at one end of a token while it is merged (0: start, 1: end), and the rank that ends each state."""
        out, ended = [(self.spelling[token], len(self.ranks))], token
        while ended in self.halves:
            part = self.halves[ended][side]
            out.append((self.spelling[part], ended))
            ended = part
        return out

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart: no merge across their border comes before those that hide its parts.

        Of equal ranks the one further left comes first.
        """
        for before, left_ended in self.edge(left, 1):
            for after, right_ended in self.edge(right, 0):
                rank = self.ranks.get(before + after)
                if rank is not None and rank < left_ended and rank <= right_ended:
                    return False
        return True

    def _shorter(self, token: int) -> int | None:
        """The next shorter token that begins this one."""
        spelled = self.spelling[token].decode("latin-1")
        return next((self.automaton.get(spelled[:n]) for n in range(len(spelled) - 1, 0, -1) if spelled[:n] in self.automaton), None)

    def encode_word(self, data: bytes) -> list[int]:
        """Ranks of one word, as merging by rank gives them."""
        if data in self.ranks:
            return [self.ranks[data]]
        text, size = data.decode("latin-1"), len(data)
        longest_from, longest, sizes, fit = self.automaton.iter_long, self.longest, self.sizes, self.fit
        out = [token for _, token in longest_from(text)]
        good = next((n for n, fits in enumerate(map(fit, out, out[1:]), 1) if not fits), None)
        if good is None:
            return out
        token = out[good]
        del out[good:]
        at = sum(map(sizes.__getitem__, out))
        dead = bytearray(size + 1)  # places that no valid row of tokens continues from
        while at < size:
            if token is None:
                token = next(longest_from(text, at, min(size, at + longest)))[1]
            while token is not None:
                end = at + sizes[token]
                if not dead[end] and (not out or fit(out[-1], token)):
                    break
                token = self.shorter(token)
            if token is None:
                dead[at] = 1
                token = out.pop()
                at -= sizes[token]
            else:
                out.append(token)
                at, token = end, None
        return out

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text. Strings of special tokens are ordinary text."""
        known, out = self.known.new, []
        for word in self.words(text):
            ids = known.get(word)
            if ids is None:
                ids = self.known.keep(word, self.known.old.get(word) or self.encode_word(word.encode()))
                known = self.known.new
            out += ids
        return np.array(out, np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of token ids."""
        return b"".join(map(self.spelling.__getitem__, ids.tolist()))


@lru_cache(2)
def _vocabulary(content: bytes, split: str) -> BytePairs:
    """Built once in each process."""
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}, split)


class RankFile:
    """A rank file (a token in base64 and its rank on each line) that tasks build the vocabulary from."""

    def __init__(self, path: str | None = None, split: str = SPLIT) -> None:
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
            self.content, self.split = file.read(), split

    @property
    def vocabulary(self) -> BytePairs:
        return _vocabulary(self.content, self.split)


def _slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Texts in runs of about ``GROUP`` characters, so that only the ids of one run are held at a time."""
    for texts in batches:
        for _, part in texts.groupby((texts.str.len().cumsum() // GROUP).to_numpy(), sort=False):
            yield part


def encode_bytes(text: Column, file: RankFile) -> Column:
    """Token ids of a text column; none for a null or empty text."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in _slices(batches):
            yield texts.map(file.vocabulary.encode)

    return encode(F.coalesce(text, F.lit("")))


def decode_bytes(ids: Column, file: RankFile) -> Column:
    """Bytes that a column of token ids spells; null for null, an error for an unknown id."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield rows.map(file.vocabulary.decode, na_action="ignore")

    return decode(ids)


def encode_and_decode(text: Column, file: RankFile) -> Column:
    """Struct of a text's token ids and the bytes they spell, made in one pass to prove that nothing is lost."""

    @F.pandas_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in _slices(batches):
            ids = texts.map(file.vocabulary.encode)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(file.vocabulary.decode)})

    return both(F.coalesce(text, F.lit("")))
