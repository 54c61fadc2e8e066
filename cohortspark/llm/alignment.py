"""Align two tokenizers over the same texts: where tokens of both end together, and which tokens share the bytes between.

The tokens of each text are two rising lists of end offsets. All texts of a batch are merged in step: one vector of states
holds a pointer into each list for every text, each step moves the pointer whose token ends first, or both where the
tokens end together, and emits the cut found there with the tokens it links. Texts that are done leave the vector. Long
texts take part as several stretches, each from the first cut in it to the first one in the next, so that the number of
steps is bounded.

Over a corpus, each pair of linked ids counts once in every text that links it.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_texts, stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH = 512  # tokens
_LONG = 200_000  # characters; the faster library can't split longer runs of blanks
_SMALL = 64  # links of one group


def _byte_of_character() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies: most for themselves, the others, in
    order, for those from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level vocabulary file of the `tokenizers` library, whose ids must rise in the order of its merges."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        pairs = (merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"])
        if any(model["vocab"][a + b] != 256 + i for i, (a, b) in enumerate(pairs)):
            raise ValueError(f"the ids in {path} don't follow its merges")
        of = _byte_of_character()
        ranks = {bytes(of[c] for c in token): i for token, i in model["vocab"].items()}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self._encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._slow = Tokenizer.from_file(path)
        self._slow.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text) if len(text) < _LONG else self._slow.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A SentencePiece model file. It puts a space before each text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self._model.get_piece_size())
        self.tokens = [bytes([int(self._model.id_to_piece(i)[3:-1], 16)]) if self._model.is_byte(i) else
                       self._model.id_to_piece(i).replace("▁", " ").encode() for i in ids]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


@lru_cache(maxsize=4)
def _tokenizers(a: str, b: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Both tokenizers, read once in each Python process."""
    return ByteTokenizer(a), PieceTokenizer(b)


@dataclass
class Alignment:
    """Tokens of several texts, one after the other: text i has those of `a` from a_bounds[i] to a_bounds[i + 1]. Row g of
    `groups` holds the first token and the end of group g in `a`, then in `b`; text i has those from bounds[i] on."""

    a: np.ndarray
    b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    groups: np.ndarray
    bounds: np.ndarray


def merge(a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray, stretch: int = STRETCH) -> np.ndarray:
    """The groups between common ends, as rows of first token and end in both lists. Both lists rise over all texts, and
    each text ends alike in both."""
    sizes = np.diff(a_bounds)
    many = -(-sizes // stretch)
    text = np.repeat(np.arange(len(sizes)), many)
    i = a_bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * stretch
    begins = i == a_bounds[text]
    last = np.minimum(i + stretch, a_bounds[text + 1] - 1)  # a stretch ends at the first cut from this token on
    j = np.where(begins, b_bounds[text], np.searchsorted(b_ends, a_ends[i])) if len(i) else i
    # A stretch may start between two cuts: -1 until its first one, up to which the stretch before it goes.
    first_a, first_b = np.where(begins, i, -1), j.copy()
    found = [np.empty((4, 0), np.int64)]
    while len(i):
        a, b = a_ends[i], b_ends[j]
        cut = np.flatnonzero(a == b)
        done = i[cut] >= last[cut]
        i, j = i + (a <= b), j + (b <= a)
        found.append(np.stack([first_a[cut], i[cut], first_b[cut], j[cut]]))
        first_a[cut], first_b[cut] = i[cut], j[cut]
        if done.any():
            left = np.ones(len(i), bool)
            left[cut[done]] = False
            i, j, first_a, first_b, last = i[left], j[left], first_a[left], first_b[left], last[left]
    groups = np.concatenate(found, axis=1)
    groups = groups[:, groups[0] >= 0]
    place = np.zeros(len(a_ends), np.int64)
    place[groups[0]] = 1
    ordered = np.empty_like(groups)
    ordered[:, np.cumsum(place)[groups[0]] - 1] = groups
    return ordered.T


def align(texts: list[str | None], first: ByteTokenizer, second: PieceTokenizer) -> Alignment:
    """Tokens and groups of each text. Texts that are null, empty, or that the tokenizers don't give back byte for byte
    have none."""
    sides: tuple[list, list] = ([], [])
    for text in texts:
        ids = [first.encode(" " + text), second.encode(text)] if text else [[], []]
        if text:
            if b"".join(map(second.tokens.__getitem__, ids[1])) != b" " + text.encode():  # the byte-level one loses nothing
                ids = [[], []]
        for side, own in zip(sides, ids, strict=True):
            side.append(np.array(own, np.int64))
    parts = []
    for side, tokenizer in zip(sides, (first, second), strict=True):
        ids = np.concatenate([np.empty(0, np.int64), *side])
        ends = np.cumsum(np.array(list(map(len, tokenizer.tokens)))[ids])
        parts.append((ids, ends, np.concatenate([[0], np.cumsum(list(map(len, side)), dtype=np.int64)])))
    (a, a_ends, a_bounds), (b, b_ends, b_bounds) = parts
    groups = merge(a_ends, b_ends, a_bounds, b_bounds)
    return Alignment(a, b, a_bounds, b_bounds, groups, np.searchsorted(groups[:, 0], a_bounds))


def _names(many: int, digits: int, mark: bytes) -> np.ndarray:
    return np.char.add(np.arange(many).astype(f"S{digits}"), mark)


def group_digests(found: Alignment) -> list[str]:
    """SHA-256 of each text's groups written as `a1,a2|b1;a3|b2,b3`; empty for texts without tokens."""
    first_a, end_a, first_b, end_b = found.groups.T
    digits = len(str(max(found.a.max(initial=0), found.b.max(initial=0))))
    items = np.empty(len(found.a) + len(found.b), f"S{digits + 1}")
    for ids, first, end, before, mark in ((found.a, first_a, end_a, first_b, b"|"), (found.b, first_b, end_b, end_a, b";")):
        place = np.arange(len(ids)) + np.repeat(before, end - first)
        own = _names(ids.max(initial=0) + 1, digits, b",")[ids]
        own[end - 1] = _names(ids.max(initial=0) + 1, digits, mark)[ids[end - 1]]
        items[place] = own
    raw = items.view(np.uint8).reshape(-1, digits + 1)
    used = raw != 0
    ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[found.a_bounds + found.b_bounds]
    data = raw[used].tobytes()
    return [sha256(data[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def linked_pairs(found: Alignment, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct pairs of linked ids as a * base + b, how often each is linked, and the bounds of the texts. Every
    token of a group links with every one of the other side in it."""
    first_a, end_a, first_b, end_b = found.groups.T
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    wide, links = end_b - first_b, (end_a - first_a) * (end_b - first_b)
    small = np.flatnonzero(links <= _SMALL)
    group = np.repeat(small, links[small])
    within = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
    span = (int(found.a.max(initial=0)) + 1) * base  # a text's place and its pair together stay within 64 bits
    keys = text[group] * span + found.a[first_a[group] + within // wide[group]] * base + found.b[first_b[group] + within % wide[group]]
    keys, times = np.unique(keys, return_counts=True)
    large = [(keys, times)]
    for g in np.flatnonzero(links > _SMALL).tolist():  # counted by id, as links grow with the square of a group
        (a, n), (b, m) = (np.unique(ids[start:end], return_counts=True) for ids, start, end in
                          ((found.a, first_a[g], end_a[g]), (found.b, first_b[g], end_b[g])))
        large.append(((text[g] * span + a[:, None] * base + b).ravel(), np.outer(n, m).ravel()))
    if len(large) > 1:
        keys, which = np.unique(np.concatenate([k for k, _ in large]), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, which, np.concatenate([n for _, n in large]))
        times = total
    return keys % span, times, np.searchsorted(keys, np.arange(len(found.bounds)) * span)


def _paths(a: str | None, b: str | None) -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR", "")
    return a or os.path.join(folder, "byte_bpe_50k.json"), b or os.path.join(folder, "piece_bpe_32k.model")


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def align_texts(df: DataFrame, a: str | None = None, b: str | None = None) -> DataFrame:
    """`doc_id` and `text` of `df` with the tokens of both vocabularies, `a_ids` and `b_ids`, and for each cut the number of
    tokens before it, `a_cuts` and `b_cuts`."""
    paths = _paths(a, b)

    def convert(batch: pa.RecordBatch) -> dict:
        found = align(batch.column("text").to_pylist(), *_tokenizers(*paths))
        own = np.diff(found.bounds)
        cuts = [found.groups[:, side] - np.repeat(bounds[:-1], own) for side, bounds in ((1, found.a_bounds), (3, found.b_bounds))]
        return {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "a_ids": _lists(found.a, found.a_bounds), "b_ids": _lists(found.b, found.b_bounds),
                "a_cuts": _lists(cuts[0], found.bounds), "b_cuts": _lists(cuts[1], found.bounds)}

    kind = df.schema["doc_id"].dataType.simpleString()
    return map_texts(df.select("doc_id", "text"), f"doc_id {kind}, text string, a_ids array<long>, b_ids array<long>, a_cuts array<long>, b_cuts array<long>", convert)


def align_corpus(df: DataFrame, a: str | None = None, b: str | None = None, most: int = 1_000_000) -> DataFrame:
    """How well two vocabularies agree on each document of `df`, judged by how often ids are linked in the whole corpus.

    Per row: `doc_id`, numbers of tokens `n_a` and `n_b`, of groups and links, `n_best` (links whose pair no other of the same
    id in A exceeds), `count_sum` (over links, the number of rows that link the pair) and `groups_sha256`. Texts that are null,
    empty, or not given back byte for byte have no tokens. At most `most` pairs, the most frequent ones, are sent to the tasks; the
    others are joined, with the same result.
    """
    paths = _paths(a, b)
    kind = df.schema["doc_id"].dataType.simpleString()
    base = len(_tokenizers(*paths)[1].tokens)

    def convert(batch: pa.RecordBatch) -> dict:
        found = align(batch.column("text").to_pylist(), *_tokenizers(*paths))
        pairs, times, bounds = linked_pairs(found, base)
        links = np.concatenate([[0], np.cumsum(times)])[bounds]
        return {"doc_id": batch.column("doc_id"), "n_a": np.diff(found.a_bounds), "n_b": np.diff(found.b_bounds), "n_groups": np.diff(found.bounds),
                "n_links": np.diff(links), "groups_sha256": group_digests(found), "pairs": _lists(pairs, bounds), "times": _lists(times, bounds)}

    texts = map_texts(df.select("doc_id", "text"), f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                      "pairs array<long>, times array<long>", convert)
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "alignment")
    counts = stored(texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "alignment")
    own = F.floor(F.col("pair") / base)
    best = counts.groupBy(own.alias("a")).agg(F.max("n").alias("top"))  # no more rows than the vocabulary
    counts = counts.join(F.broadcast(best), own == F.col("a")).select("pair", "n", (F.col("n") == F.col("top")).alias("best"))

    # The lowest power of 2 from which on no more than `most` pairs are as frequent
    sizes = {r.power: r["count"] for r in counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()}
    least = max(sizes, default=0) + 1
    while least and sum(n for power, n in sizes.items() if power >= least - 1) <= most:
        least -= 1
    sent = counts.where(F.col("n") >= 2**least).toArrow().sort_by("pair")
    keys, n, top = (sent.column(c).to_numpy() for c in ("pair", "n", "best"))

    def look_up(batch: pa.RecordBatch) -> dict:
        bounds = batch.column("pairs").offsets.to_numpy()
        bounds = bounds - bounds[0]
        pairs, times = batch.column("pairs").flatten().to_numpy(), batch.column("times").flatten().to_numpy()
        at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
        known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
        sums = [np.where(known, times * values[at] if len(keys) else 0, 0) for values in (top, n)]
        sums = [np.diff(np.concatenate([[0], np.cumsum(v)])[bounds]) for v in sums]
        left = np.concatenate([[0], np.cumsum(~known)])[bounds]
        return {"row": batch.column("row"), "n_best": sums[0], "count_sum": sums[1], "pairs": _lists(pairs[~known], left), "times": _lists(times[~known], left)}

    schema = "row long, n_best long, count_sum long, pairs array<long>, times array<long>"
    judged = stored(map_texts(texts.select("row", "pairs", "times", "groups_sha256"), schema, look_up, text="groups_sha256"), "alignment")
    rare = judged.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    rare = rare.join(counts.where(F.col("n") < 2**least), F.col("pairs") == F.col("pair"))
    sums = judged.select("row", "n_best", "count_sum").unionByName(
        rare.select("row", (F.col("best").cast("long") * F.col("times")).alias("n_best"), (F.col("n") * F.col("times")).alias("count_sum")))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
