"""Find benchmark passages in training documents with a positional inverted index.

The index is cut by document: each segment holds the postings of some megabytes of whole texts, so
a common word never gathers in one task. A search starts from the rarest word of a window, moves
its positions back to where the window would begin, and keeps those that the lists of the other
words confirm.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_texts, stored
from .words import LETTERS, split_words

INDEX = "segment string, ids array<string>, bounds array<long>, terms binary, counts binary, steps binary"
HITS = "segment string, place long, id string, n_words long, hits array<struct<item:string,start:long,stop:long>>"


def _postings(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms in order, how often each occurs, and all positions by term, then place."""
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    keys = np.sort((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64))
    terms = keys >> bits << bits
    first = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))) if len(keys) else np.empty(0, np.int64)
    return terms[first], np.diff(np.append(first, len(keys))), (keys & ((np.uint64(1) << bits) - np.uint64(1)))


def build_index(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                segment_mb: int = 12) -> DataFrame:
    """Store the positions of all words of all documents; one row per segment of whole documents.

    Words are runs of digits, letters and non-ASCII characters with A-Z lower-cased. Null and empty
    texts are kept as documents without words; repeated ids stay separate documents.
    """

    def segment(batch: pa.RecordBatch) -> dict:
        words = split_words(batch.column("text"), LETTERS)
        terms, counts, positions = _postings(words.hashes)
        steps = np.diff(positions.astype(np.int64), prepend=0)
        return {"segment": [uuid.uuid4().hex], "ids": [batch.column("id").to_pylist()], "bounds": [words.bounds], "terms": [terms.tobytes()],
                "counts": [counts.astype(np.uint32).tobytes()],
                # Bytes of equal weight stand together, which compresses well.
                "steps": [steps.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :5].T.tobytes()]}

    rows = documents.select(F.col(id_column).cast("string").alias("id"), F.col(text).alias("text"))
    return stored(map_texts(rows, INDEX, segment, most=segment_mb << 20), "positional-index")


class _Segment:
    def __init__(self, row: dict):
        self.name, self.ids = row["segment"], row["ids"]
        self.bounds = np.asarray(row["bounds"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.counts = np.frombuffer(row["counts"], np.uint32).astype(np.int64)
        planes = np.frombuffer(row["steps"], np.uint8).reshape(5, -1)
        steps = np.zeros((planes.shape[1], 8), np.uint8)
        steps[:, :5] = planes.T
        steps[:, 5:] = np.where(planes[4] >= 128, 255, 0)[:, None]
        self.places = np.cumsum(steps.view("<i8").ravel())
        self.firsts = np.concatenate(([0], np.cumsum(self.counts)))
        self.bits = np.uint64(max(1, int(self.bounds[-1]).bit_length()))

    def lookup(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window whose words all occur here, its row number and its words' term numbers."""
        keys = windows >> self.bits << self.bits
        at = np.minimum(np.searchsorted(self.terms, keys), max(len(self.terms) - 1, 0))
        found = np.flatnonzero((self.terms[at] == keys).all(axis=1)) if len(self.terms) else np.empty(0, np.int64)
        return found, at[found]

    def occurrences(self, terms: np.ndarray, slop: int) -> np.ndarray:
        """Word positions where the window begins, each word at most `slop` places off and all in one document."""
        order = np.argsort(self.counts[terms], kind="stable")
        begins = low = high = np.empty(0, np.int64)
        for turn, offset in enumerate(order.tolist()):
            a, b = self.firsts[terms[offset]], self.firsts[terms[offset] + 1]
            places = self.places[a:b]
            if turn == 0:
                document = np.searchsorted(self.bounds, places, side="right")
                begins, low, high = places - offset, self.bounds[document - 1], self.bounds[document]
                continue
            near = np.searchsorted(places, np.maximum(begins + offset - slop, low))
            kept = (near < len(places)) & (places[np.minimum(near, len(places) - 1)] <= np.minimum(begins + offset + slop, high - 1))
            begins, low, high = begins[kept], low[kept], high[kept]
            if not len(begins):
                break
        return np.maximum(np.minimum(begins, high - len(terms)), low)


def _windows(items: pa.Table, size: int) -> dict[int, tuple[np.ndarray, list[list[str]]]]:
    """By length: the distinct windows, and the items that hold each."""
    words = split_words(items.column("text").combine_chunks(), LETTERS)
    holders: dict[bytes, dict[str, None]] = {}
    for i, item in enumerate(items.column("item").to_pylist()):
        own = words.text(i)
        for a in range(max(1, len(own) - size + 1) if len(own) else 0):
            holders.setdefault(own[a : a + size].tobytes(), {})[item] = None
    by_length: dict[int, list[bytes]] = {}
    for window in holders:
        by_length.setdefault(len(window) // 8, []).append(window)
    return {n: (np.frombuffer(b"".join(found), np.uint64).reshape(-1, n), [list(holders[w]) for w in found])
            for n, found in by_length.items()}


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def find_passages(index: DataFrame, items: DataFrame, id_column: str = "item_id", text: str = "text",
                  window: int = 10, slop: int = 0, block: int = 20_000) -> DataFrame:
    """Search every window of `window` consecutive item words in all indexed documents.

    Returns one row per document: id, n_words, and hits (item, start, stop in words; overlapping
    windows of an item joined). An item with fewer words is one window, an item without words finds
    nothing. With `slop` each word may stand so many places from where the phrase has it. Items are
    read in blocks of about `block`, each searched over the whole index, so that no task holds them all.
    """
    items = items.select(F.col(id_column).cast("string").alias("item"), F.col(text).alias("text"))
    blocks = max(1, -(-items.count() // block))
    found = None
    for i in range(blocks):
        chosen = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i)
        windows = _windows(chosen.toArrow(), window)

        def search(batches, windows=windows):
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    yield _matches(_Segment(row), windows, slop)

        part = index.mapInArrow(search, HITS)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:  # a document's place in the index keeps repeated ids apart
        found = found.groupBy("segment", "place", "id", "n_words").agg(F.flatten(F.collect_list("hits")).alias("hits"))
    return found.select("id", "n_words", "hits")


def _matches(segment: _Segment, windows: dict, slop: int) -> pa.RecordBatch:
    spans: dict[int, dict[str, list[tuple[int, int]]]] = {}
    for size, (hashes, holders) in windows.items():
        for w, terms in zip(*segment.lookup(hashes), strict=True):
            for begin in segment.occurrences(terms, slop).tolist():
                document = int(np.searchsorted(segment.bounds, begin, side="right")) - 1
                at = begin - int(segment.bounds[document])
                for item in holders[w]:
                    spans.setdefault(document, {}).setdefault(item, []).append((at, at + size))
    hits = [[{"item": item, "start": a, "stop": b} for item, own in spans[d].items() for a, b in _merged(own)]
            if d in spans else [] for d in range(len(segment.ids))]
    kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
    return pa.RecordBatch.from_arrays(
        [pa.array([segment.name] * len(hits), pa.string()), pa.array(np.arange(len(hits))),
         pa.array(segment.ids, pa.string()), pa.array(np.diff(segment.bounds)), pa.array(hits, kind)],
        names=["segment", "place", "id", "n_words", "hits"])


def summarize(found: DataFrame, id_type: str = "long") -> DataFrame:
    """Per document: words, words inside any passage, items found and a digest of their sorted ids."""
    spans = F.array_sort(F.transform("hits", lambda h: F.struct(h["start"].alias("start"), h["stop"].alias("stop"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda s, h: F.struct((s["n"] + F.greatest(F.lit(0), h["stop"] - F.greatest(h["start"], s["upto"]))).alias("n"),
                              F.greatest(s["upto"], h["stop"]).alias("upto")), lambda s: s["n"])
    items = F.array_sort(F.array_distinct("hits.item"))
    return found.select(
        F.col("id").cast(id_type).alias("doc_id"), "n_words", covered.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (covered > 0).alias("contaminated"))
