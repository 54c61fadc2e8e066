"""Sample several different segmentations of whole texts over a SentencePiece vocabulary, and decode them.

All ways to cut a text into pieces form a lattice. Giving each one its log probability plus Gumbel
noise and keeping the k highest samples without replacement. The search never lists them: the noise
of a whole branch is drawn first, the best branch is followed to the end of the text, and every
branch left aside on the way gets its own noise below that of its parent. The best of those starts the next
sample. All draws follow from the row's key.

The public vocabularies of the pair-merging kind hold ranks instead of probabilities; a piece's probability is
taken to fall with its rank.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_texts
from .words import mix

SPACE = 0x2581
_LITERAL = 0x110001  # a space mark that stands in the text itself
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), 0xD1342543DE82EF95
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SLOTS = 20
#: Nodes that a task's lattice has room for; characters from which a word is walked through by itself.
MOST, LONG = 600_000, 200
SAMPLES = "array<struct<ids:array<int>,log_prob:double,log_inclusion:double>>"


def _uniform(seed: np.ndarray | np.uint64) -> np.ndarray:
    return ((mix(seed) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class Vocabulary:
    """Pieces of a SentencePiece model file with byte pieces, and their log probabilities times `alpha`: the
    smaller it is, the more the samples differ."""

    def __init__(self, path: str, alpha: float = 0.3):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = np.zeros(256, np.int32)
        self.pieces: list[tuple[int, str]] = []
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                self.bytes[int(model.id_to_piece(i)[3:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.pieces.append((i, model.id_to_piece(i)))
        weight = 1 / (np.arange(len(self.pieces) + 1) + 10.0)
        order = np.argsort([-model.get_score(i) for i, _ in self.pieces], kind="stable")
        self.log_probs = np.empty(len(self.pieces) + 1)
        self.log_probs[order] = np.log(weight / weight.sum())[:-1]
        self.log_probs[-1] = np.log(weight[-1] / weight.sum())  # any byte
        self.log_probs *= alpha
        self.longest = max(len(p) for _, p in self.pieces)
        self.table = self._table()  # made once, here, and sent along

    def _table(self) -> tuple[np.ndarray, ...]:
        """By hash: all pieces and their beginnings, with the piece's number or -1."""
        known: dict[str, int] = {p[:n]: -1 for _, p in self.pieces for n in range(1, len(p))}
        known |= {p: k for k, (_, p) in enumerate(self.pieces)}
        size = np.array([len(p) for p in known])
        symbols = np.frombuffer("".join(known).encode("utf-32-le"), np.uint32)
        hashes = mix(_sums(symbols, np.cumsum(size) - size, np.cumsum(size)))
        order = np.argsort(hashes)
        hashes, number = hashes[order], np.fromiter(known.values(), np.int32)[order]
        slots, place = np.zeros(1 << _SLOTS, np.int32), hashes >> np.uint64(64 - _SLOTS)
        slots[place] = np.arange(len(hashes))
        slots[place[1:][place[1:] == place[:-1]]] = -1  # several hashes share this slot
        return hashes, number, slots, np.append([i for i, _ in self.pieces], -1).astype(np.int32)

    @cached_property
    def texts(self) -> dict[int, bytes]:
        out = {i: p.replace("▁", " ").encode() for i, p in self.pieces}
        return out | {int(i): bytes([b]) for b, i in enumerate(self.bytes)}

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash; -1 for the beginning of one, -2 for neither."""
        keys, number, slots, _ = self.table
        at = slots[hashes >> np.uint64(64 - _SLOTS)]
        shared = np.flatnonzero(at < 0)
        at[shared] = np.minimum(np.searchsorted(keys, hashes[shared]), len(keys) - 1)
        return np.where(keys[at] == hashes, number[at], -2)

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded; the space before the first word is not part of it."""
        return b"".join(self.texts[i] for i in ids).decode("utf-8", "replace")[1:]


def _sums(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A sum for each run of characters, which depends on their order. The runs follow one another."""
    place = np.arange(len(symbols)) - np.repeat(starts, stops - starts)
    power = np.full(int(place.max(initial=0)) + 1, _BASE, np.uint64)
    power[0] = 1
    return np.add.reduceat(mix(symbols.astype(np.uint64)) * np.multiply.accumulate(power)[place], starts)


class Lattice:
    """All segmentations of the distinct words of some texts. Node i stands before a character of one of them. A task keeps its
    lattice from one slice of texts to the next, as most words come again."""

    def __init__(self, vocabulary: Vocabulary, room: int = MOST):
        self.vocabulary, self.room = vocabulary, room
        self.common = self.hashes, self.first, _ = np.empty(0, np.uint64), np.empty(0, np.int64), 0
        shape = (room, vocabulary.longest)
        self.piece, self.log_probs, self.bounds = (np.empty(shape, kind) for kind in (np.int32, np.float32, np.float32))
        self.choices, self.left, self.symbols = np.empty(room, np.int16), np.empty(room, np.int64), np.empty(room, np.uint32)

    def holding(self, hashes: np.ndarray, counts: np.ndarray, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Lattice:
        """A lattice that has these distinct words: this one, or a larger one if they don't fit. Those with a count above 1 stay in it
        for later slices while they take up to a third of the room; the others make way for the next slice's."""
        known, first, size = self.common
        new = np.arange(len(hashes))
        if len(known):
            new = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] != hashes)
        new = new[np.argsort(counts[new] < 2, kind="stable")]
        length = stops[new] - starts[new]
        ends = size + np.cumsum(length)
        if len(new) and ends[-1] > self.room:
            whole = int((stops - starts).sum())
            return Lattice(self.vocabulary, max(MOST, whole)).holding(hashes, counts, symbols, starts, stops)
        if len(new):
            self._add(size, symbols[np.arange(size, ends[-1]) - np.repeat(ends - length - starts[new], length)], length)
        self.hashes, self.first = _merged(known, hashes[new], first, ends - length)
        often = int(np.count_nonzero(counts[new] > 1))
        if often and ends[often - 1] <= self.room // 3:
            self.common = *_merged(known, hashes[new[:often]], first, (ends - length)[:often]), int(ends[often - 1])
        return self

    def _add(self, start: int, symbols: np.ndarray, size: np.ndarray) -> None:
        """Lay out words of these sizes from node `start` on."""
        vocabulary, total, n = self.vocabulary, len(symbols), self.vocabulary.longest
        own, ends = slice(start, start + total), np.cumsum(size)
        piece, scores, bounds, self.symbols[own] = self.piece[own], self.log_probs[own], self.bounds[own], symbols
        left = self.left[own] = np.repeat(ends, size) - np.arange(total)  # characters up to the word's end
        up = np.full(total + 1, _BASE, np.uint64)
        up[0] = 1
        down = np.full(total + 1, _INVERSE, np.uint64)
        down[0] = 1
        up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(symbols.astype(np.uint64)) * up[:-1])))
        piece[:], scores[:], choices = -1, -np.inf, np.zeros(total, np.int16)
        costs = np.append(vocabulary.log_probs, -np.inf).astype(np.float32)
        active = np.arange(total)
        for length in range(1, n + 1):
            active = active[left[active] >= length]
            found = vocabulary.find(mix((sums[active + length] - sums[active]) * down[active]))
            known = np.maximum(found, -1)
            if length == 1:  # what is no piece is written in bytes
                known[found < 0] = len(vocabulary.log_probs) - 1
            at = active * n + (length - 1)
            piece.reshape(-1)[at], scores.reshape(-1)[at] = known, costs.take(known)
            choices[active] += known >= 0
            active = active[found > -2]
        self.choices[own] = choices
        # A byte's cost counts once for each byte of the character.
        wide = np.flatnonzero(piece[:, 0] == len(vocabulary.log_probs) - 1)
        code = np.where(symbols[wide] == _LITERAL, SPACE, symbols[wide])
        scores[wide, 0] *= 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        # Sum over all ways to go on, from the words' ends back: all short words at once, long ones each by itself.
        mass = np.zeros(total + n + 1, np.float32)
        ahead = np.lib.stride_tricks.sliding_window_view(mass[1:], n)
        turn = np.where(np.repeat(size > LONG, size), LONG + 1, left).astype(np.uint8)
        order, back = np.argsort(turn, kind="stable"), np.empty(total, np.intp)
        back[order] = np.arange(total)
        edges = np.unique(np.append(0, np.cumsum(np.bincount(turn)[1 : LONG + 1])))
        # In this order, the nodes of one turn lie together.
        ordered, summed = scores.take(order, 0), np.empty((total, n), np.float32)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            at = order[a:b]
            reach = min(n, int(left[at[0]]))
            on = ordered[a:b, :reach]
            if reach == left[at[0]]:  # the longest step ends the word
                on[:, :-1] += ahead[at, : reach - 1]
            else:
                on += ahead[at, :reach]
            top = on.max(1)
            sums = np.exp(on - top[:, None]).cumsum(1)
            summed[a:b, :reach], summed[a:b, reach:] = sums, sums[:, -1:]
            whole = mass[at] = top + np.log(sums[:, -1])
            on -= whole[:, None]
        ordered.take(back, 0, out=scores, mode="clip")
        summed.take(back, 0, out=bounds, mode="clip")
        steps = np.arange(1, n + 1)
        for word in np.flatnonzero(size > LONG).tolist():
            a, b = int(ends[word] - size[word]), int(ends[word])
            inside = np.append(_mass(scores[a:b]), np.zeros(n))
            scores[a:b] += inside[np.arange(b - a)[:, None] + steps] - inside[: b - a, None]
            np.cumsum(np.exp(scores[a:b]), axis=1, out=bounds[a:b])

    def walk(self, words: np.ndarray, seeds: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """One random path through each word: the nodes passed and the lengths taken, word after word,
        and how many of them each word has."""
        at = self.first[words]
        long = self.left[at] > LONG
        active, rounds = np.flatnonzero(~long), []
        at = at[active]
        for step in range(LONG):
            if not len(active):
                break
            draw = _uniform(seeds[active] + np.uint64(step * _STEP % (1 << 64))).astype(np.float32)
            row = self.bounds.take(at, 0)
            passed = np.einsum("ij->i", (row <= (draw * row[:, -1])[:, None]).view(np.uint8))  # a faster sum of short rows
            taken = np.minimum(passed.astype(np.int64), row.shape[1] - 1)
            rounds.append((active, at, taken))
            go = taken + 1 < self.left[at]
            active, at = active[go], (at + taken + 1)[go]
        for word in np.flatnonzero(long).tolist():
            a = int(self.first[words[word]])
            b = a + int(self.left[a])
            draws = _uniform(seeds[word] + np.arange(b - a, dtype=np.uint64) * np.uint64(_STEP)).astype(np.float32)
            row = self.bounds[a:b]
            # What would be taken at each node is known before it is clear which nodes the path passes.
            taken = np.minimum((row <= (draws * row[:, -1])[:, None]).sum(1), row.shape[1] - 1)
            nodes, here, onward = [], 0, (np.arange(b - a) + taken + 1).tolist()
            while here < b - a:
                nodes.append(here)
                here = onward[here]
            rounds.append((np.full(len(nodes), word), a + np.array(nodes), taken[nodes]))
        if not rounds:
            none = np.empty(0, np.int64)
            return (none, none), np.zeros(len(words), np.int64)
        owner, nodes, lengths = (np.concatenate(r) for r in zip(*rounds, strict=True))
        order = np.argsort(owner, kind="stable")
        return (nodes[order], lengths[order]), np.bincount(owner, minlength=len(words))


def _merged(known: np.ndarray, hashes: np.ndarray, first: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of both kinds with their places."""
    both = np.concatenate((known, hashes))
    order = np.argsort(both)
    return both[order], np.concatenate((first, places))[order]


def _mass(scores: np.ndarray) -> list[float]:
    """Log of the summed probability of all ways from each node of one word to its end."""
    at, length = np.nonzero(scores > -np.inf)
    chances = np.exp(scores[at, length].astype(np.float64)).tolist()
    first = np.searchsorted(at, np.arange(len(scores) + 1)).tolist()
    # Sums are kept relative to 2.0 ** power, which moves before they leave the range of a float.
    onward, sums, logs, power = (length + 1).tolist(), [0.0] * len(scores) + [1.0], [0.0] * len(scores), 0.0
    for i in range(len(scores) - 1, -1, -1):
        total = 0.0
        for e in range(first[i], first[i + 1]):
            total += chances[e] * sums[i + onward[e]]
        sums[i] = total
        logs[i] = math.log(total) + power
        if not 1e-100 < total < 1e100:
            for j in range(i, min(i + len(scores[0]), len(scores)) + 1):
                sums[j] /= total
            power += math.log(total)
    return logs


def _sample(lattice: Lattice, words: np.ndarray, fresh: list, key: np.uint64, k: int) -> list[tuple]:
    """The k best (nodes, lengths, log_prob, log_inclusion) of one text, fewer if it has fewer ways."""
    drawn, used = np.empty(0), 0

    def uniform(n: int = 1) -> np.ndarray:
        nonlocal drawn, used
        if used + n > len(drawn):  # many at a time, as most calls take one
            more = np.arange(len(drawn), used + n + 300, dtype=np.uint64)
            drawn = np.concatenate((drawn, _uniform(key ^ (more * _BASE))))
        used += n
        return drawn[used - n : used]

    def noise(bound: float, logs: np.ndarray) -> np.ndarray:
        return -np.logaddexp(-bound, np.log(-np.log(uniform(len(logs)))) - logs)

    paths, aside = [], []  # aside: (noise, path, step, lengths already taken there)

    def add(nodes: np.ndarray, lengths: np.ndarray, value: float, since: int) -> None:
        steps = lattice.log_probs[nodes, lengths].astype(np.float64)
        before = np.concatenate(([0.0], np.cumsum(steps)))
        paths.append((nodes, lengths, before, value))
        open_ = since + np.flatnonzero(lattice.choices[nodes[since:]] > 1)
        if len(open_):
            # Draws have 53 bits, so a branch 45 below the best one can't win.
            open_ = open_[before[open_] > before[open_[0]] - 90]
            logs = before[open_] + np.log(np.maximum(-np.expm1(steps[open_]), 1e-12))
            near = np.flatnonzero(logs > logs.max() - 45)
            found = noise(value, logs[near])
            for i in np.argsort(found)[-k - 1 :].tolist():  # no more than these can be needed
                aside.append((float(found[i]), len(paths) - 1, int(open_[near[i]]), (int(lengths[open_[near[i]]]),)))

    (nodes, lengths), counts = fresh[0]
    add(nodes, lengths, float(-np.log(-np.log(uniform()[0]))), 0)
    while len(paths) < k and aside:
        best = max(range(len(aside)), key=lambda i: aside[i][0])
        value, parent, step, taken = aside.pop(best)
        nodes, lengths, before, _ = paths[parent]
        at = int(nodes[step])
        chances = np.exp(lattice.log_probs[at].astype(np.float64))
        chances[list(taken)] = 0
        own = int(min(np.searchsorted(np.cumsum(chances), uniform()[0] * chances.sum(), side="right"), len(chances) - 1))
        chances[own] = 0
        if (chances > 0).any():
            logs = np.array([before[step] + np.log(chances.sum())])
            aside.append((float(noise(value, logs)[0]), parent, step, (*taken, own)))
        new_nodes, new_lengths = [at], [own]
        while new_lengths[-1] + 1 < lattice.left[new_nodes[-1]]:
            new_nodes.append(new_nodes[-1] + new_lengths[-1] + 1)
            row = lattice.bounds[new_nodes[-1]]
            new_lengths.append(int(min(np.searchsorted(row, uniform()[0] * row[-1], side="right"), len(row) - 1)))
        # The words after this one go another way, drawn for this sample alone.
        (later, later_lengths), counts = fresh[len(paths)]
        word = int(np.count_nonzero(lattice.left[nodes[:step]] == lengths[:step] + 1))
        skip = int(counts[: word + 1].sum())
        add(np.concatenate((nodes[:step], new_nodes, later[skip:])), np.concatenate((lengths[:step], new_lengths, later_lengths[skip:])),
            value, step + 1)
    rest = max((a[0] for a in aside), default=-np.inf)
    out = []
    for nodes, lengths, before, _ in paths:
        x = before[-1] - rest
        out.append((nodes, lengths, before[-1], x if x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 700)))))))
    return out


def encode(texts: pa.Array, keys: np.ndarray, lattice: Lattice, k: int) -> tuple[pa.Array, Lattice]:
    """The samples of each text, best first, null for a null text; and the lattice to go on with."""
    vocabulary = lattice.vocabulary
    whole = [" " + (t or "") for t in texts.to_pylist()]
    symbols = np.frombuffer("".join(whole).encode("utf-32-le"), np.uint32).copy()
    symbols[symbols == SPACE] = _LITERAL
    symbols[symbols == 32] = SPACE
    ends = np.cumsum([0, *map(len, whole)])
    first = symbols == SPACE
    first[1:] &= symbols[:-1] != SPACE
    first[ends[:-1]] = True
    starts = np.flatnonzero(first)
    stops = np.append(starts[1:], len(symbols))
    # Equal words share their part of the lattice.
    hashes = _sums(symbols, starts, stops)
    distinct, one, words, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    lattice = lattice.holding(distinct, counts, symbols, starts[one], stops[one])
    words = np.searchsorted(lattice.hashes, distinct)[words]
    bounds = np.searchsorted(starts, ends)
    number = np.arange(len(starts)) - np.repeat(bounds[:-1], np.diff(bounds))
    seeds = np.repeat(keys, np.diff(bounds)) + number.astype(np.uint64) * _BASE
    fresh = []
    for r in range(k):
        steps, counts = lattice.walk(words, mix(seeds + np.uint64(r + 1)))
        fresh.append((steps, counts, np.concatenate(([0], np.cumsum(counts)))))
    piece_ids, spelled = vocabulary.table[3], len(vocabulary.log_probs) - 1
    ids, id_ends, logs, inclusion, sample_ends = [], [0], [], [], [0]
    for i, valid in enumerate(texts.is_valid().to_pylist()):
        if valid:
            a, b = bounds[i], bounds[i + 1]
            own = [(tuple(s[at[a] : at[b]] for s in steps), counts[a:b]) for steps, counts, at in fresh]
            for nodes, lengths, log_prob, included in _sample(lattice, words[a:b], own, keys[i], k):
                piece = lattice.piece[nodes, lengths]
                out = piece_ids[piece]
                if len(raw := np.flatnonzero(piece == spelled)):
                    code = lattice.symbols[nodes[raw]]
                    out[raw] = vocabulary.bytes[np.minimum(code, 127)]
                    wide = code >= 128
                    for j, c in zip(raw[wide][::-1].tolist(), code[wide][::-1].tolist(), strict=True):
                        data = chr(SPACE if c == _LITERAL else c).encode()
                        out = np.concatenate((out[:j], vocabulary.bytes[list(data)], out[j + 1 :]))
                ids.append(out)
                id_ends.append(id_ends[-1] + len(out))
                logs.append(log_prob), inclusion.append(included)
        sample_ends.append(len(logs))
    flat = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32), pa.int32())
    rows = pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(id_ends, pa.int32()), flat), pa.array(logs, pa.float64()), pa.array(inclusion, pa.float64())],
        names=["ids", "log_prob", "log_inclusion"])
    return pa.ListArray.from_arrays(pa.array(sample_ends, pa.int32()), rows, mask=texts.is_null() if texts.null_count else None), lattice


def sample_segmentations(documents: DataFrame, key: str = "doc_id", text: str = "text", k: int = 2, model: str | None = None,
                         alpha: float = 0.3, column: str = "samples") -> DataFrame:
    """Add `column`: up to `k` different segmentations of every whole text as piece ids, each with its log
    probability and the log of its chance to be among the k. They depend only on the row's key and text.
    An empty text has the one segmentation of the space before it; a null text has null. `model` is a
    SentencePiece model file with byte pieces; by default that in the folder TOKENIZER_DIR."""
    vocabulary = Vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), alpha)
    columns = [c for c in documents.columns if c != column]
    rows = documents.select(F.struct(*columns).alias("kept"), F.col(text).alias("text"), F.xxhash64(F.col(key).cast("string")).alias("key"))

    lattices: list[Lattice] = []  # one for each task, which fills its own copy

    def convert(batch: pa.RecordBatch) -> dict:
        keys = batch.column("key").to_numpy().view(np.uint64)
        samples, lattice = encode(batch.column("text"), keys, lattices.pop() if lattices else Lattice(vocabulary), k)
        lattices.append(lattice)
        return {"kept": batch.column("kept"), column: samples}

    done = map_texts(rows, f"kept {rows.schema['kept'].dataType.simpleString()}, `{column}` {SAMPLES}", convert, most=512 << 10)
    return done.select("kept.*", column)


def decode_pieces(encoded: DataFrame, ids: str, model: str | None = None, column: str = "decoded") -> DataFrame:
    """Add `column`: the text of each list of piece ids in the column `ids`, exactly as it was encoded. A null list has a null text,
    an empty one an empty text. Control pieces, null ids and ids outside the vocabulary are an error."""
    vocabulary = Vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    columns = [c for c in encoded.columns if c != column]
    rows = encoded.select(F.struct(*columns).alias("kept"), F.col(ids).cast("array<int>").alias("ids"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if i is None else vocabulary.decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(texts, pa.string())], names=["kept", column])

    kind = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(convert, f"kept {kind}, `{column}` string").select("kept.*", column)
