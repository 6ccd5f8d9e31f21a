"""Toxicity by compression distance with zstandard dictionaries.

One dictionary holds the word beginnings and words that toxic texts use far more
often than ordinary ones, the other those of ordinary texts. Windows of a toxic
text then compress better with the first. How much better, and in how many
windows, becomes a score by a logistic curve whose coefficients, and so the
threshold, come from labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifflow.llm.rolling import mix

WINDOW = 16
#: shorter strings that a window shares with a dictionary don't count
SHARED = 6
#: lengths of telling strings, with the space before them, and how often they occur at least
SHORTEST, LONGEST, LEAST = 4, 24, 8
#: weight of all toxic texts together in the calibration against that of all ordinary ones, however many
#: there are of each, so that the threshold doesn't depend on how the texts were sampled
WEIGHT = 0.35
#: begins every window and ends both dictionaries, so that compression pays for every window; no text holds it
OPENING = bytes(range(128, 152))


def _plain(text: str | None) -> bytes:
    return b" " + b" ".join((text or "").lower().encode().split()) + b" "


def _windows(data: bytes) -> np.ndarray:
    """Offsets and lengths of windows of about ``WINDOW`` bytes that cover the text and end at spaces."""
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    cuts = np.unique(spaces[np.minimum(np.searchsorted(spaces, np.arange(0, len(data) + WINDOW, WINDOW)), len(spaces) - 1)])
    return np.stack([cuts[:-1], np.diff(cuts) + 1], axis=1).astype(np.uint64)


def _words(texts: Iterable[bytes]) -> dict[bytes, int]:
    """Words with the number of different neighbours, before and after, that they occur between.

    Copies of a document repeat the neighbours too, so they don't make a word look frequent.
    """
    places: dict[bytes, int] = {}
    rows = [np.array([0, *(places.setdefault(w, len(places) + 1) for w in text.split()), 0], np.uint64) for text in texts]
    every = np.concatenate([np.zeros(2, np.uint64), *rows])
    _, different = np.unique(mix(mix(every[:-2]) + every[2:]) + every[1:-1], return_index=True)
    counts = np.bincount(every[different + 1].astype(np.int64), minlength=len(places) + 1)[1:].tolist()
    return {b" " + w + b" ": n for w, n in zip(places, counts, strict=True)}


def _beginnings(own: dict[bytes, int], other: dict[bytes, int]) -> tuple[Counter[bytes], Counter[bytes]]:
    """How often both classes use each word beginning that the first uses often enough."""
    often, often_other = Counter[bytes](), Counter[bytes]()
    for size in range(SHORTEST, LONGEST + 1):
        counts = [Counter[bytes](), Counter[bytes]()]
        for count, words in zip(counts, (own, other), strict=True):
            for word, n in words.items():
                count[word[:size]] += n
        found = {s for s, n in counts[0].items() if n >= LEAST}
        often.update({s: counts[0][s] for s in found})
        often_other.update({s: counts[1][s] for s in found})
        own, other = ({w: n for w, n in words.items() if len(w) > size and w[:size] in found} for words in (own, other))
    return often, often_other


def _typical(own: dict[bytes, int], other: dict[bytes, int]) -> bytes:
    """Word beginnings that one class uses far more often than the other, in full length, most frequent last."""
    often, often_other = _beginnings(own, other)
    share = sum(own.values()) / max(1, sum(other.values()))

    def telling(s: bytes) -> bool:
        n, expected = often[s], (often_other[s] + 0.5) * share
        return n > 7 * expected and n * np.log(n / expected) - (n - expected) > 20

    longer: dict[bytes, list[bytes]] = {}
    for s in often:
        longer.setdefault(s[:-1], []).append(s)
    found: dict[bytes, int] = {}
    open_ = [s for s in often if telling(s) and not (len(s) > SHORTEST and telling(s[:-1]))]
    while open_:
        s = open_.pop()
        # go on where a few continuations hold most of its words
        then = [x for x in longer.get(s, []) if often[x] >= 0.3 * often[s]]
        if sum(often[x] for x in then) >= 0.7 * often[s]:
            open_ += then
        elif len(s) <= SHARED and s in longer:  # too short to count by itself
            open_ += longer[s]
        else:
            found[s] = often[s]
    return b"".join(sorted(found, key=lambda s: (found[s], s)))


@dataclass
class ToxicityModel:
    """Two dictionaries and the coefficients of the score."""

    ordinary: bytes
    toxic: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    _made: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_made": []}

    def features(self, text: str | None) -> list[float]:
        """Bytes saved by the toxic dictionary: the most, the mean, and how many windows save some."""
        if not self._made:
            settings = zstandard.ZstdCompressionParameters(
                window_log=17, hash_log=14, chain_log=6, search_log=1, min_match=SHARED, target_length=0, strategy=zstandard.STRATEGY_FAST,
                write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            )
            for content in (self.ordinary, self.toxic):
                dictionary = zstandard.ZstdCompressionDict(content + OPENING, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                self._made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        data = _plain(text)
        windows = _windows(data)
        if not len(windows):
            return [0.0] * len(self.centre)
        opened = b"".join([OPENING + data[a : a + n] for a, n in windows.tolist()])
        lengths = windows[:, 1] + np.uint64(len(OPENING))
        segments = np.stack([np.cumsum(lengths) - lengths, lengths], axis=1).astype(np.uint64).tobytes()
        sizes = []
        for compressor in self._made:
            packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(opened, segments), threads=1)
            sizes.append(np.fromiter(map(len, packed), np.int64, len(windows)))
        saved = np.sort(sizes[0] - sizes[1])[::-1]
        some = [(saved >= k).sum() for k in range(1, 5)]
        return [saved[0], saved[:3].mean(), saved.mean(), *[(n / len(saved)) ** 0.5 for n in some], *[np.log1p(n) for n in some]]

    def score(self, text: str | None) -> float:
        """Likelihood from 0 to 1 that the text is toxic."""
        z = (np.asarray(self.features(text), float) - self.centre) / self.scale
        return float(1 / (1 + np.exp(-np.clip(z @ self.weights[:-1] + self.weights[-1], -30, 30))))


def train_toxicity(labelled: list[tuple[str, int]]) -> ToxicityModel:
    """Fit dictionaries and thresholds on texts labelled 0 or 1.

    Without texts of both classes the score is the share of toxic texts, 0 if there are none.
    """
    toxic = [_plain(t) for t, y in labelled if y == 1]
    ordinary = [_plain(t) for t, y in labelled if y == 0]
    width = 11
    if not toxic or not ordinary:
        flat = 30.0 if toxic else -30.0
        return ToxicityModel(b"", b"", np.zeros(width), np.ones(width), np.append(np.zeros(width), flat))
    said, said_toxic = _words(ordinary), _words(toxic)
    model = ToxicityModel(
        _typical(said, said_toxic),
        _typical(said_toxic, said),
        np.zeros(width),
        np.ones(width),
        np.zeros(width + 1),
    )
    x = np.array([model.features(t) for t, _ in labelled], float)
    y = np.array([label for _, label in labelled], float)
    model.centre, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.column_stack([(x - model.centre) / model.scale, np.ones(len(x))])
    each = np.where(y == 1, WEIGHT * len(ordinary) / len(toxic), 1.0)
    for _ in range(30):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(z @ model.weights, -30, 30)))
        model.weights = model.weights + np.linalg.solve((z * (each * p * (1 - p))[:, None]).T @ z + np.eye(width + 1), z.T @ (each * (y - p)) - model.weights)
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column; a null or empty text has the score of a text without toxic strings."""

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(model.score)

    return score(F.coalesce(text, F.lit("")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """Keep the documents whose score is below ``limit``; columns stay as they are."""
    return docs.where(toxicity(F.col(text_col), model) < limit)
