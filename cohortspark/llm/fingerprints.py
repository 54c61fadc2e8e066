"""Merkle trees over the sections and paragraphs of texts: equal roots mean equal texts, and following the branches that
differ leads to the edits.

A paragraph is a line. A section is a run of paragraphs up to a blank line, or up to one whose own digest ends it (one in
eight does), so that an edit changes the sections around it and leaves all others alone. Below each paragraph lie its
sentences, long ones in runs of eight words and long words in runs of 64 characters. Joined, the leaves are the text again, with every blank and line end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LINE = re.compile(r"[^\n]*\n|[^\n]+\Z")
_LEAF = re.compile(r"\s*(?:\S{0,63}[^\s.!?。！？]\s+){0,7}\S{1,64}\s*|\s+")
_SECTION = 8
CHANGES = "array<struct<start:int,end:int>>"


@dataclass(slots=True)
class Node:
    """A part of a text from code point `start` on, `size` long."""

    digest: bytes
    start: int
    size: int
    parts: list[Node] = field(default_factory=list)


def _parent(parts: list[Node], start: int) -> Node:
    return Node(blake2b(b"".join(p.digest for p in parts), digest_size=16, person=b"node").digest(), start, sum(p.size for p in parts), parts)


def _paragraph(line: str, start: int) -> Node:
    leaves, at = [], start
    for piece in _LEAF.findall(line):
        leaves.append(Node(blake2b(piece.encode(), digest_size=16, person=b"leaf").digest(), at, len(piece)))
        at += len(piece)
    return _parent(leaves, start)


def merkle_tree(text: str | None) -> Node:
    """The tree of a text; null counts as empty."""
    sections, own, at, first = [], [], 0, 0
    for line in _LINE.findall(text or ""):
        own.append(_paragraph(line, at))
        at += len(line)
        if line.isspace() or own[-1].digest[0] % _SECTION == 0:
            sections.append(_parent(own, first))
            own, first = [], at
    if own:
        sections.append(_parent(own, first))
    return _parent(sections, 0)


def _unmatched(mine: list[Node], theirs: list[Node]) -> tuple[list[Node], list[Node]]:
    """Nodes of each side without an equal one on the other, each matching one."""
    found = Counter(node.digest for node in theirs)
    left = []
    for node in mine:
        if found[node.digest]:
            found[node.digest] -= 1
        else:
            left.append(node)
    spare = []
    for node in theirs:
        if found[node.digest]:
            found[node.digest] -= 1
            spare.append(node)
    return left, spare


def differing(tree: Node, other: Node) -> list[Node]:
    """Leaves of `tree` that `other` lacks. Only branches without an equal one on the other side are followed; equal
    parts may stand anywhere."""
    mine, theirs = _unmatched([tree], [other])
    while any(node.parts for node in mine):
        mine, theirs = _unmatched(*([part for node in side for part in node.parts] for side in (mine, theirs)))
    return [node for node in mine if node.size]


def likeness(tree: Node, other: Node, changed: list[Node]) -> float:
    """Share of both texts that lies in equal parts, from 0 to 1. `changed` are the leaves that `other` lacks."""
    whole = tree.size + other.size
    return 2 * (tree.size - sum(node.size for node in changed)) / whole if whole else 1.0


def _spans(changed: list[Node]) -> list[dict]:
    spans: list[dict] = []
    for node in sorted(changed, key=lambda node: node.start):
        if spans and spans[-1]["end"] == node.start:
            spans[-1]["end"] += node.size
        else:
            spans.append({"start": node.start, "end": node.start + node.size})
    return spans


def compare_texts(df: DataFrame, text: str, others: list[str], keep: list[str]) -> DataFrame:
    """Fingerprint the text column `text` and compare it with each column of `others`.

    Returns the columns `keep` as struct `kept`, `fingerprint` (the root in hexadecimal), and for each other column a
    struct of its name: its own `fingerprint`, `likeness` (0 to 1) and `changes`, the ranges of code points of `text`
    that the other one lacks. A null text counts as empty; two empty ones are alike."""
    from pyspark.sql.pandas.types import to_arrow_schema

    result = f"struct<fingerprint:string,likeness:double,changes:{CHANGES}>"
    out = df.select(F.struct(*keep).alias("kept"), F.lit("").alias("fingerprint"), *[F.lit(None).cast(result).alias(c) for c in others]).schema
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots, found = [], [[] for _ in others]
            for own, *rest in zip(*(batch.column(i + 1) for i in range(len(others) + 1)), strict=True):
                tree = merkle_tree(own.as_py())
                roots.append(tree.digest.hex())
                for rows, value in zip(found, rest, strict=True):
                    other = merkle_tree(value.as_py())
                    changed = differing(tree, other)
                    rows.append({"fingerprint": other.digest.hex(), "likeness": likeness(tree, other, changed), "changes": _spans(changed)})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow.field(0).type), pa.array(roots), *(pa.array(rows, arrow.field(i + 2).type) for i, rows in enumerate(found))], schema=arrow)

    return df.select(F.struct(*keep).alias("kept"), text, *others).mapInArrow(run, out)
