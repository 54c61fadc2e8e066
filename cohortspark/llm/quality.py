"""Judge text quality without labelled examples.

Several simple labellers vote good or bad on every document, or abstain. Expectation-maximisation
over all their votes finds how far each can be trusted and how likely each document is good. A
linear scorer over hashed words and word shapes then learns those posterior labels, and so judges also what
no labeller has a rule for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import map_texts
from .words import NON_SPACE, Words, split_words

BITS = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_UPPER = np.array([65 <= b <= 90 for b in range(256)], np.uint8)
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)], np.uint8)
_STOP = np.array([b in b".!?" for b in range(256)], np.uint8)
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)], np.uint8)
#: Bytes by their kind, for word shapes: letters, capitals and digits are alike, marks stay themselves.
_SHAPE = np.array([2 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b
                   for b in range(256)], np.uint8)

#: Each labeller's measure: up to where it speaks for good (None: never), and from where on for bad.
LABELLERS = {"marks": (0.08, 0.18), "words with marks": (None, 0.20), "capitals": (None, 0.50), "repeats": (None, 0.15),
             "bare marks": (None, 0.15), "few different words": (None, 0.90), "odd word length": (2.0, 8.0),
             "long sentences": (60.0, 150.0)}


def _sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    out, filled = np.zeros(len(bounds) - 1), np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], dtype=np.int64)
    return out


def measures(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """One number for each text and labeller; not-a-number where a text has too few words to tell."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    bounds, n = np.concatenate(([0], np.cumsum(lengths))), np.diff(words.bounds)
    letters, spaces = _sum(_LETTER[words.data], bounds), _sum(_SPACE[words.data], bounds)
    same = np.zeros(len(words.hashes), np.uint8)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.bounds[:-1][n > 0]] = 0
    size = words.ends - words.starts
    lettered = np.concatenate(([0], np.cumsum(_LETTER[words.data], dtype=np.int64)))
    bare = (lettered[words.ends] == lettered[words.starts]).astype(np.uint8)
    # Words that end in two marks or more, as in "word***".
    marked = (size > 2) & (lettered[words.ends] == lettered[np.maximum(words.ends - 2, words.starts)]) & (bare == 0)
    # Long texts repeat words anyway, so different words are counted anew in every 2,000.
    different = np.array([sum(len(np.unique(own[a : a + 2000])) for a in range(0, len(own), 2000)) for own in map(words.text, range(len(n)))])
    with np.errstate(divide="ignore", invalid="ignore"):
        out = {"marks": 1 - letters / (lengths - spaces), "words with marks": _sum(marked.astype(np.uint8), words.bounds) / n,
               "capitals": _sum(_UPPER[words.data], bounds) / letters,
               "repeats": _sum(same, words.bounds) / n, "bare marks": _sum(bare, words.bounds) / n,
               "few different words": 1 - different / n,
               "odd word length": np.abs(_sum(size, words.bounds) / n - 6),
               "long sentences": n / (1 + _sum(_STOP[words.data], bounds))}
    return {k: np.where((n >= 5) & np.isfinite(v), v, np.nan) for k, v in out.items()}


def votes(texts: pa.Array) -> np.ndarray:
    """A number for each text whose base-3 digits are the votes: 0 abstains, 1 is bad, 2 is good."""
    found = measures(texts, split_words(texts, NON_SPACE))
    code = np.zeros(len(texts), np.int64)
    for name, (good, bad) in LABELLERS.items():
        code = code * 3 + np.where(found[name] >= bad, 1, np.where(found[name] <= (-1 if good is None else good), 2, 0))
    return code


def _digits(codes: np.ndarray) -> np.ndarray:
    return codes[:, None] // 3 ** np.arange(len(LABELLERS))[::-1] % 3


def posterior(codes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that documents with these votes are good, by expectation-maximisation. Labellers are
    taken to err independently; each has its own chance of every vote on good and on bad documents."""
    digits = _digits(codes)
    good = np.clip((1 + (digits == 2).sum(1)) / (2 + (digits > 0).sum(1) + 2 * (digits == 1).sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            weight = counts * share
            table = np.stack([((digits == v) * weight[:, None]).sum(0) + 1 for v in range(3)])
            table = np.log(table / table.sum(0))
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.take_along_axis(table, digits, 0).sum(1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return good


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of every word, three each, and the bounds of each text in them: the word, its shape,
    and its shape with whether it repeats the word before."""
    words = split_words(texts, NON_SPACE)
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    offsets = pa.py_buffer(np.concatenate(([0], np.cumsum(lengths))).astype(np.int64))
    shapes = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(_SHAPE[words.data])])
    shape = split_words(shapes, NON_SPACE).hashes
    same = np.zeros(len(shape), np.uint64)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    out = np.stack((words.hashes, shape + np.uint64(1), shape * np.uint64(3) + same), 1).ravel() * _ODD
    return (out >> np.uint64(64 - BITS)).astype(np.int32), words.bounds * 3


#: The usual result counts as much as this many features (three a word).
_LEAN = 30


@dataclass
class QualityModel:
    """Weights of the hashed features, the constant, and the usual result, to which short texts lean."""

    weights: np.ndarray
    constant: float
    usual: float

    def score(self, texts: pa.Array) -> np.ndarray:
        features, bounds = _features(texts)
        total, filled = np.zeros(len(texts)), np.flatnonzero(np.diff(bounds))
        if len(filled):
            total[filled] = np.add.reduceat(self.weights[features], bounds[filled])
        n = np.diff(bounds)
        own = (total + self.constant * n + self.usual * _LEAN) / (n + _LEAN)
        return np.where(n > 0, 1 / (1 + np.exp(-np.clip(own, -500, 500))), 0.0)


def _fit(rows: pa.Table, rounds: int = 200, rate: float = 2.0) -> QualityModel:
    """Logistic regression on probabilities; each text's features weigh one in all."""
    counts = rows.column("counts").combine_chunks()
    owner = np.repeat(np.arange(len(rows)), np.diff(counts.offsets.to_numpy()))
    feature = rows.column("features").combine_chunks().flatten().to_numpy()
    share = counts.flatten().to_numpy().astype(float)
    share /= np.bincount(owner, share, len(rows))[owner]
    target = rows.column("good").to_numpy()
    weights, constant, speed = np.zeros(1 << BITS), 0.0, np.full(1 << BITS, 1e-8)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(np.bincount(owner, weights[feature] * share, len(rows)) + constant, -500, 500)))
        error = target - guess
        slope = np.bincount(feature, error[owner] * share, 1 << BITS) / len(rows) - 1e-6 * weights
        speed += slope**2
        weights += rate * slope / np.sqrt(speed)
        constant += rate * error.mean()
    return QualityModel(weights, float(constant), float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3))))


def train(documents: DataFrame, text: str = "text", most: int = 4_000) -> QualityModel | None:
    """Learn from unlabelled documents: the labellers' accuracy from the votes on all, the scorer from about
    `most` of them, chosen by a hash of the text. Null texts teach nothing; None if no document is left."""
    rows = documents.select(F.col(text).alias("text")).where("text is not null")
    cast = map_texts(rows, "votes long", lambda b: {"votes": votes(b.column("text"))}).groupBy("votes").count().toArrow()
    if not cast.num_rows:
        return None
    codes, counts = cast.column("votes").to_numpy(), cast.column("count").to_numpy()
    good = dict(zip(codes.tolist(), posterior(codes, counts).tolist(), strict=True))

    def learn(batch: pa.RecordBatch) -> dict:
        features, bounds = _features(batch.column("text"))
        own = [np.unique(features[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return {"features": [f for f, _ in own], "counts": [n for _, n in own], "good": [good[v] for v in votes(batch.column("text")).tolist()]}

    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < 1_000_003 * min(1.0, most / counts.sum()))
    sample = map_texts(chosen, "features array<int>, counts array<long>, good double", learn).where("size(features) > 0").toArrow()
    return _fit(sample) if sample.num_rows else None


def predict(documents: DataFrame, model: QualityModel | None, text: str = "text", keep: list[Column | str] = (),
            least: float = 0.5, unpacked: bool = True) -> DataFrame:
    """The columns `keep` with quality (0 to 1) and rejected (quality below `least`) for every whole text. A text that is
    null or has no words has quality 0; without a model every text has. Where columns of `keep` have names of
    results, turn `unpacked` off to get them as fields of the one column `kept`."""
    if model is None:
        kept = [*keep] if unpacked else [F.struct(*keep).alias("kept")]
        return documents.select(*kept, F.lit(0.0).alias("quality"), F.lit(True).alias("rejected"))
    kept = documents.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))
    kind = kept.schema["kept"].dataType.simpleString()
    scored = map_texts(kept, f"kept {kind}, quality double",
                       lambda b: {"kept": b.column("kept"), "quality": model.score(b.column("text"))})
    return scored.select("kept.*" if unpacked else "kept", F.col("quality"), (F.col("quality") < least).alias("rejected"))
