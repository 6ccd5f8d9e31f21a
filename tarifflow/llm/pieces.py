"""SentencePiece encoding and decoding in batches of words.

Distinct words of one length advance together. Hashes of all their substrings
are looked up among the sorted keys of the vocabulary at once. For unigram
models a Viterbi pass keeps, at every position, the best score and where its
last piece began. Byte-pair models merge neighbours in the order of their
scores instead; every round merges the best pair of each word.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tarifflow.llm.rolling import mix

SPACE = "\u2581"
_P = np.uint64(0x9E3779B97F4A7C15)
#: longer words are merged one by one with a queue, as rounds over all their pairs would take too long
LONG = 256
#: characters encoded together: the more, the more words they share, and the more memory they take
GROUP = 1 << 20


def _codes(points: np.ndarray) -> np.ndarray:
    return mix(points.astype(np.uint64) + np.uint64(1))


@dataclass
class PieceModel:
    """Vocabulary of a SentencePiece model, with pieces sorted by the hash of their characters."""

    pieces: list[str]
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    byte_of: dict[int, int]
    unknown: int
    unigram: bool
    prefix: bool
    longest: int
    split: bool

    def __post_init__(self) -> None:
        #: which low bits of hashes occur at all: rules out most substrings without a search
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.keys & np.uint64((1 << 22) - 1)] = True
        spelled = [bytes([self.byte_of[i]]) if i in self.byte_of else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.ends = np.cumsum([len(x) for x in spelled])
        self.begins = np.append(0, self.ends[:-1])
        self.place = {self.pieces[i]: at for at, i in enumerate(self.ids.tolist())}

    def _found(self, rows: np.ndarray) -> np.ndarray:
        """Place in the sorted vocabulary of every substring [start, start + size) of equally long words, or -1."""
        words, length = rows.shape
        codes = _codes(rows)
        out = np.full((words, length, min(length, self.longest) + 1), -1, np.int32)
        hashes = np.zeros((words, length), np.uint64)
        for size in range(1, out.shape[2]):
            n = length - size + 1
            hashes = hashes[:, :n] * _P + codes[:, size - 1 :]
            row, start = np.nonzero(self.maybe[hashes & np.uint64((1 << 22) - 1)])
            sought = hashes[row, start]
            at = np.minimum(np.searchsorted(self.keys, sought), len(self.keys) - 1)
            out[row, start, size] = np.where(self.keys[at] == sought, at, -1)
        return out

    def _viterbi(self, found: np.ndarray) -> np.ndarray:
        """Start of the best last piece before every position, marked as ends of pieces."""
        words, length, sizes = found.shape
        unseen = self.scores.min() - 10
        best = np.full((words, length + 1), -np.inf)
        best[:, 0] = 0
        back = np.zeros((words, length + 1), np.int64)
        for end in range(1, length + 1):
            size = np.arange(min(end, sizes - 1), 0, -1)
            place = found[:, end - size, size]
            score = np.where(place >= 0, self.scores[place], np.where(size == 1, unseen, -np.inf)) + best[:, end - size]
            choice = score.argmax(axis=1)
            best[:, end] = score[np.arange(words), choice]
            back[:, end] = end - size[choice]
        after = np.zeros((words, length), np.int64)
        row, at = np.arange(words), np.full(words, length)
        while len(row):
            after[row, back[row, at]] = at
            at = back[row, at]
            row, at = row[at > 0], at[at > 0]
        return after

    def _merge(self, found: np.ndarray) -> np.ndarray:
        """End of the piece that starts at every position (0: none does), after all merges."""
        words, length, sizes = found.shape
        after = np.broadcast_to(np.arange(1, length + 1), (words, length)).copy()
        score = np.append(self.scores, -np.inf)
        going, cells = np.arange(words), np.arange(length)
        while len(going) and length > 1:
            ends = after[going]
            nexts = np.take_along_axis(np.pad(ends, ((0, 0), (0, 1))), ends, axis=1)
            size = nexts - cells
            fits = (ends > 0) & (nexts > 0) & (size < sizes)
            value = np.where(fits, score[found[going[:, None], cells, np.where(fits, size, 0)]], -np.inf)
            best = value.argmax(axis=1)
            row = np.arange(len(going))
            more = value[row, best] > -np.inf
            going, best, row = going[more], best[more], row[more]
            after[going, ends[row, best]] = 0
            after[going, best] = nexts[row, best]
        return after

    def _merge_long(self, word: str) -> list[str]:
        """The same merges with a queue, for words of any length."""
        parts: list[str | None] = list(word)
        left, right = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if 0 <= i and right[i] < len(parts):
                joined = parts[i] + parts[right[i]]
                if joined in self.place:
                    heapq.heappush(queue, (-self.scores[self.place[joined]], i, joined))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, joined = heapq.heappop(queue)
            j = right[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], right[i] = joined, None, right[j]
            if right[i] < len(parts):
                left[right[i]] = i
            offer(left[i])
            offer(i)
        return [p for p in parts if p is not None]

    def _spelled(self, place: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces, and how many each place takes: characters without a piece become bytes or unknown."""
        count, missing = np.ones(len(place), np.int64), np.flatnonzero(place < 0)
        ids = self.ids[place].astype(np.int32)
        if not len(missing):
            return ids, count
        chars, back = np.unique(points[missing], return_inverse=True)
        spelled = [self.byte_ids[list(chr(c).encode())] if len(self.byte_ids) else np.array([self.unknown]) for c in chars]
        sizes = np.array([len(x) for x in spelled])
        count[missing] = sizes[back]
        first = np.cumsum(count) - count
        out = np.repeat(ids, count)
        own = sizes[back]
        inner = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        source = np.concatenate(spelled)
        out[np.repeat(first[missing], own) + inner] = source[np.repeat((np.cumsum(sizes) - sizes)[back], own) + inner]
        return out, count

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of distinct words one after the other, and where each word's ids begin and end."""
        if not words:
            return np.zeros(0, np.int32), np.zeros((2, 0), np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        edges = np.flatnonzero(np.diff(lengths[order], prepend=-1))
        parts, counts = [], np.zeros(len(words), np.int64)
        for a, b in zip(edges, np.append(edges[1:], len(words)), strict=True):
            length = int(lengths[order[a]])
            step = max(1, (1 << 18) // length)
            for at in range(a, b, step):
                own = order[at : min(b, at + step)]
                rows = np.frombuffer("".join([words[i] for i in own]).encode("utf-32-le"), np.uint32).reshape(-1, length)
                if length > LONG and not self.unigram:
                    pieces = [self._merge_long(words[i]) for i in own]
                    row = np.repeat(np.arange(len(own)), [len(p) for p in pieces])
                    flat = [p for word in pieces for p in word]
                    place = np.array([self.place.get(p, -1) for p in flat])
                    points = np.array([ord(p[0]) for p in flat])
                else:
                    found = self._found(rows)
                    after = self._viterbi(found) if self.unigram else self._merge(found)
                    row, start = np.nonzero(after)
                    place, points = found[row, start, after[row, start] - start], rows[row, start]
                ids, taken = self._spelled(place, points)
                parts.append(ids)
                counts[own] = np.bincount(row, taken, len(own)).astype(np.int64)
        begin = np.zeros(len(words), np.int64)
        begin[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(parts), np.stack([begin, counts])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of every text."""
        plain = [(SPACE if self.prefix and t else "") + t.replace(" ", SPACE) for t in texts]
        cut = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+") if self.split else re.compile("(?s).+")
        numbers: dict[str, int] = {}
        words = [[numbers.setdefault(w, len(numbers)) for w in cut.findall(t)] for t in plain]
        flat, (begin, count) = self.encode_words(list(numbers))
        every = np.array([w for own in words for w in own], np.int64)
        sizes = count[every]
        ends = np.cumsum(sizes)
        ids = flat[np.repeat(begin[every] - (ends - sizes), sizes) + np.arange(sizes.sum())]
        stops = np.append(0, ends)[np.cumsum([len(own) for own in words])]
        return np.split(ids, stops[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """Text of piece ids; bytes that form no character become replacement characters."""
        sizes = self.ends[ids] - self.begins[ids]
        data = self.spelling[np.repeat(self.begins[ids] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
        text = data.tobytes().decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def load_pieces(path: str | None = None) -> PieceModel:
    """Read a SentencePiece model file; by default the byte-pair model in the folder TOKENIZER_DIR."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto.ParseFromString(file.read())
    spec = proto.normalizer_spec
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces or proto.trainer_spec.model_type not in (1, 2):
        raise ValueError("only unigram and byte-pair models without text normalisation are supported")
    pieces = [p.piece for p in proto.pieces]
    plain = np.array([i for i, p in enumerate(proto.pieces) if p.type in (1, 4, 5)])
    keys = []
    for i in plain:
        h = np.uint64(0)
        with np.errstate(over="ignore"):
            for c in _codes(np.array([ord(x) for x in pieces[i]], np.uint32)):
                h = h * _P + c
        keys.append(h)
    keys = np.array(keys, np.uint64)
    order = np.argsort(keys)
    byte_ids = np.array([i for i, p in enumerate(proto.pieces) if p.type == 6])
    return PieceModel(
        pieces,
        keys[order],
        plain[order],
        np.array([proto.pieces[i].score for i in plain[order]]),
        byte_ids,
        {int(i): b for b, i in enumerate(byte_ids)},
        next(i for i, p in enumerate(proto.pieces) if p.type == 2),
        proto.trainer_spec.model_type == 1,
        spec.add_dummy_prefix,
        max(len(pieces[i]) for i in plain),
        not any(SPACE in pieces[i].lstrip(SPACE) for i in plain),
    )


def _slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Texts in runs of about ``GROUP`` characters, so that only the ids of one run are held at a time."""
    for texts in batches:
        group = texts.str.len().cumsum() // GROUP
        for _, part in texts.groupby(group.to_numpy(), sort=False):
            yield part


def encode_pieces(text: Column, model: PieceModel) -> Column:
    """Piece ids of a text column; none for a null or empty text."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in _slices(batches):
            yield pd.Series(model.encode(texts.tolist()))

    return encode(F.coalesce(text, F.lit("")))


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Text of a column of piece ids."""

    @F.pandas_udf("string")
    def decode(rows):
        return rows.map(lambda ids: model.decode(np.asarray(ids, np.int64)))

    return decode(ids)


def encode_and_check(text: Column, model: PieceModel) -> Column:
    """Struct of the piece ids of a text and of whether they decode to exactly that text.

    A text that holds the mark for spaces itself (U+2581) doesn't come back, as it decodes to a space.
    """

    @F.pandas_udf("piece_ids array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in _slices(batches):
            ids = model.encode(texts.tolist())
            yield pd.DataFrame({"piece_ids": ids, "restored": [model.decode(x) == t for x, t in zip(ids, texts, strict=True)]})

    return encode(F.coalesce(text, F.lit("")))
