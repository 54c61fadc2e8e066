"""Tell the language of whole texts with one character model per language.

Each model gives the probability of a letter after the three before it, smoothed with interpolated
Kneser-Ney. All languages share one sorted array of packed character sequences per order, with a column of
log probabilities for each language, so that a text is read once. The language whose model needs
the fewest bits a letter wins; a text that fits even that one much worse than its own texts do is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import map_texts, stored

ORDER = 4
#: A language with fewer measured texts gets its limit from those of all languages.
MEASURED = 20
FOLDS = 5
UNKNOWN = "und"
_COUNTS = "lang string, gram long, n long"
_SCORES = "lang string, score double, bits double, letters long, rejected boolean"


@lru_cache(maxsize=1)
def _characters() -> np.ndarray:
    """For each code point its lower-case letter folded to 16 bits, or 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint16)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            lower = ord(c.lower()[0])
            table[code] = (lower ^ (lower >> 16) * 40503) & 0xFFFF or 1
    return table


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed sequences of four characters ending at each character, and the bounds of each text. Runs
    of other characters count as one break; a text begins and ends with a break."""
    whole = [f" {t} " if t else "" for t in texts.to_pylist()]
    symbols = _characters()[np.frombuffer("".join(whole).encode("utf-32-le", "surrogatepass"), np.uint32)]
    ends = np.cumsum([0, *map(len, whole)])
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    begins = ends[:-1][np.diff(ends) > 0]
    kept[begins] = True
    bounds = np.concatenate(([0], np.cumsum(kept)))[ends]
    symbols = symbols[kept].astype(np.uint64)
    grams = symbols.copy()
    for k in range(1, ORDER):
        grams[k:] |= symbols[:-k] << np.uint64(16 * k)
    # The first characters of a text must not see the text before it.
    for k in range(ORDER - 1):
        at = bounds[:-1][np.diff(bounds) > k] + k
        grams[at] &= np.uint64((1 << 16 * (k + 1)) - 1)
    return grams, bounds


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, values, len(found))


def _look(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


class _Smoothed:
    """Interpolated Kneser-Ney estimates of one language, from the counts of its longest sequences."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, alphabet: int):
        self.levels, self.alphabet = {}, alphabet
        for k in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts = grams >> np.uint64(16)
            self.levels[k] = (discount, (grams, counts), _sums(contexts, counts), _sums(contexts, np.ones(len(grams))))
            if k > 1:  # shorter sequences count by how many different characters come before them
                grams, counts = _sums(grams & np.uint64((1 << 16 * (k - 1)) - 1), np.ones(len(grams)))

    def left_over(self, k: int, contexts: np.ndarray) -> np.ndarray:
        discount, _, totals, kinds = self.levels[k]
        total = _look(*totals, contexts)
        return np.where(total > 0, discount * _look(*kinds, contexts) / np.maximum(total, 1), 1.0)

    def probability(self, k: int, grams: np.ndarray) -> np.ndarray:
        if k == 0:
            return np.full(len(grams), 1 / self.alphabet)
        discount, counts, totals, _ = self.levels[k]
        contexts = grams >> np.uint64(16)
        own = np.maximum(_look(*counts, grams) - discount, 0) / np.maximum(_look(*totals, contexts), 1)
        lower = self.probability(k - 1, grams & np.uint64((1 << 16 * (k - 1)) - 1))
        return own + self.left_over(k, contexts) * lower


_SLOT_BITS = 20


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)


@dataclass
class LanguageModels:
    """Models of several languages, and how well each language's own texts fit (mean bits a letter, the
    spread between texts, and the spread that single letters add)."""

    languages: list[str]
    levels: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    unseen: np.ndarray
    fit: dict[str, tuple[float, float]] = field(default_factory=dict)

    def __post_init__(self):
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.slots[_slot(self.levels[ORDER][0])] = np.arange(len(self.levels[ORDER][0]))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each language's model needs for the last character of each sequence."""
        out = rest = None
        for k in range(ORDER, 0, -1):
            keys, costs, contexts, weights = self.levels[k]
            if out is None:  # most sequences are found at the first try, without a search
                at = self.slots[_slot(grams)]
                seen = keys[at] == grams
                missed = np.flatnonzero(~seen)
                at[missed] = np.minimum(np.searchsorted(keys, grams[missed]), len(keys) - 1)
                seen[missed] = keys[at[missed]] == grams[missed]
                out = costs[at]
                rest = np.arange(len(grams))
                out[~seen] = 0
            else:
                at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
                seen = keys[at] == grams
                out[rest[seen]] += costs[at[seen]]
            rest, grams = rest[~seen], grams[~seen]
            at = np.minimum(np.searchsorted(contexts, grams >> np.uint64(16)), len(contexts) - 1)
            known = contexts[at] == grams >> np.uint64(16)
            out[rest[known]] += weights[at[known]]
            grams = grams & np.uint64((1 << 16 * (k - 1)) - 1)
        out[rest] += self.unseen
        return out


def _estimate(counts: pa.Table) -> LanguageModels:
    languages = sorted(set(counts.column("lang").to_pylist()))
    lang = np.array(counts.column("lang").to_pylist(), object)
    grams = counts.column("gram").to_numpy().view(np.uint64)
    n = counts.column("n").to_numpy().astype(float)
    alphabet = len(np.unique(grams & np.uint64(0xFFFF))) + 1
    models = []
    for name in languages:
        own = np.flatnonzero(lang == name)
        own = own[np.argsort(grams[own])]
        models.append(_Smoothed(grams[own], n[own], alphabet))
    levels = {}
    for k in range(ORDER, 0, -1):
        keys = np.unique(grams & np.uint64((1 << 16 * k) - 1))
        contexts = np.unique(keys >> np.uint64(16))
        levels[k] = (keys, np.stack([-np.log2(m.probability(k, keys)) for m in models], 1).astype(np.float32), contexts,
                     np.stack([-np.log2(m.left_over(k, contexts)) for m in models], 1).astype(np.float32))
    return LanguageModels(languages, levels, np.full(len(languages), np.log2(alphabet), np.float32))


def _score(texts: pa.Array, models: LanguageModels, strictness: float) -> dict:
    grams, bounds = _grams(texts)
    total, filled = np.zeros((len(texts), len(models.languages))), np.flatnonzero(np.diff(bounds))
    if len(filled):
        total[filled] = np.add.reduceat(models.bits(grams), bounds[filled], axis=0, dtype=np.float64)
    letters = np.concatenate(([0], np.cumsum(grams & np.uint64(0xFFFF) != 0)))
    letters = letters[bounds[1:]] - letters[bounds[:-1]]
    lang, score, each, rejected = [], [], [], []
    for own, n, length in zip(total, letters.tolist(), np.diff(bounds).tolist(), strict=True):
        if not n:
            lang.append(UNKNOWN), score.append(0.0), each.append(None), rejected.append(True)
            continue
        best = int(np.argmin(own))
        needed = float(own[best]) / length
        mean, spread = models.fit.get(models.languages[best], (needed, 0.0))
        lang.append(models.languages[best])
        score.append(float(1 / np.exp2(np.clip(own[best] - own, -1000, 0)).sum()))
        each.append(needed)
        rejected.append(needed > mean + strictness * spread * (1 + 10 / length**0.5))
    return {"lang": lang, "score": score, "bits": each, "letters": letters, "rejected": rejected}


def _count(batch: pa.RecordBatch) -> dict:
    grams, bounds = _grams(batch.column("text"))
    names, which = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
    owner = np.repeat(which, np.diff(bounds))
    out = {"lang": [], "gram": [], "n": []}
    for i, name in enumerate(names):
        own, n = np.unique(grams[owner == i], return_counts=True)
        out["lang"] += [name] * len(own)
        out["gram"].append(own.view(np.int64)), out["n"].append(n)
    return {k: v if k == "lang" else np.concatenate(v) for k, v in out.items()}


def _learn(rows: DataFrame) -> LanguageModels | None:
    counts = map_texts(rows.select("lang", "text"), _COUNTS, _count).groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    return _estimate(counts) if counts.num_rows else None


def _measure(rows: DataFrame, models: LanguageModels | None) -> dict[str, tuple[int, float, float]]:
    """For each language, how many of its texts are told as such, and the mean and variance of their bits."""
    told = predict(rows.select("lang", "text"), models, keep=[F.col("lang").alias("truth")]).where("truth = lang and letters >= 20")
    found = told.groupBy("lang").agg(F.count("*").alias("n"), F.avg("bits").alias("mean"), F.var_pop("bits").alias("variance"))
    return {r["lang"]: (r["n"], r["mean"], r["variance"]) for r in found.collect()}


def _pool(parts: list[tuple[int, float, float]]) -> tuple[int, float, float]:
    n = sum(p[0] for p in parts)
    mean = sum(p[0] * p[1] for p in parts) / n
    return n, mean, sum(p[0] * (p[2] + (p[1] - mean) ** 2) for p in parts) / n


def _limits(languages: list[str], parts: list[dict[str, tuple[int, float, float]]]) -> dict[str, tuple[float, float]]:
    """Mean bits and spread of each language's texts. Where too few are measured, the spread is the usual one
    within a language, and the mean at least that of all languages."""
    own = {x: _pool([p[x] for p in parts if x in p]) for x in languages if any(x in p for p in parts)}
    if not own:
        return {}
    n, usual, _ = _pool([*own.values()])
    within = (sum(m * v for m, _, v in own.values()) / n) ** 0.5
    out = {}
    for x in languages:
        m, mean, variance = own.get(x, (0, usual, 0.0))
        if m >= MEASURED:
            out[x] = (mean, max((variance * m / (m - 1)) ** 0.5, 0.02 * mean))
        else:
            out[x] = (max(mean, usual), max(within, 0.05 * max(mean, usual)))
    return out


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", most: int = 2_000) -> LanguageModels | None:
    """Learn one model for each value of `lang`, from about `most` whole texts of each, chosen by a hash of
    the text. A fifth of them only measures how well a language's own texts fit; a language with no more than
    `most` texts learns from all, and its fit is measured by cross-validation. Rows with a null or
    without letters teach nothing; returns None if nothing is left."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    shares = {r["lang"]: min(1.0, most / r["n"]) for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return None
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = rows.withColumns({"draw": draw / share, "whole": share == 1}).where("draw < 1")
    models = _learn(sample.where("whole or draw >= 0.2"))
    if models is None:
        return None
    parts = [_measure(sample.where("not whole and draw < 0.2"), models)] if min(shares.values()) < 1 else []
    if max(shares.values()) == 1:
        few = stored(sample.where("whole").select("lang", "text", F.floor(F.col("draw") * FOLDS).alias("fold")), "languages")
        parts += [_measure(few.where(F.col("fold") == k), _learn(few.where(F.col("fold") != k))) for k in range(FOLDS)]
    models.fit = _limits(models.languages, parts)
    return models


def predict(documents: DataFrame, models: LanguageModels | None, text: str = "text", keep: list[Column | str] = (),
            strictness: float = 12.0, unpacked: bool = True) -> DataFrame:
    """Language of every whole text: the columns `keep` with lang, score (its posterior probability), bits
    a character, letters and rejected. A text that is null or has no letter is `und`, with score 0, and
    rejected; so is every text without models. A text is also rejected if its bits lie `strictness`
    deviations above those of its language's own texts, more for short texts. Where columns of `keep` have
    names of results, turn `unpacked` off to get them as fields of the one column `kept`."""
    if models is None:
        kept = [*keep] if unpacked else [F.struct(*keep).alias("kept")]
        return documents.select(*kept, F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                                F.lit(None).cast("double").alias("bits"), F.lit(0).cast("long").alias("letters"),
                                F.lit(True).alias("rejected"))
    kept = documents.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))
    kind = kept.schema["kept"].dataType.simpleString()

    def score(batch: pa.RecordBatch) -> dict:
        return {"kept": batch.column("kept"), **_score(batch.column("text"), models, strictness)}

    scored = map_texts(kept, f"kept {kind}, {_SCORES}", score, most=1 << 20)
    return scored.select("kept.*", *scored.columns[1:]) if unpacked else scored
