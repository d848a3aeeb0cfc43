"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from agriflux.llm.ranks import add_position
from agriflux.llm.tokens import ID, encoder
from agriflux.session import materialize

# Ranges into which the pieces of one length are cut for numbering.
SLICES = 1024


class OpenRoom:
    """Segment tree over remaining capacities: which ones have an open bin."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = np.zeros(2 * self.leaves, bool)

    def mark(self, room: int, is_open: bool) -> None:
        at = self.leaves + room
        self.used[at] = is_open
        while at > 1:
            at //= 2
            self.used[at] = self.used[2 * at] or self.used[2 * at + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest remaining capacity of at least ``least`` that has an open bin."""
        at = self.leaves + least
        while not self.used[at]:
            while at & 1:
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.used[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where best-fit decreasing puts ``counts[length]`` documents of each length.

    Returns rows ``(length, first, each, bin, offset)``, ordered by length and first: documents
    ``first`` and on of that length go to bins ``bin``, ``bin + 1``, ... from ``offset`` on,
    ``each`` to a bin. Documents of one length are alike to the algorithm, so it places runs of
    them at once, and its work and result depend on ``capacity``, not on the number of documents:
    a length splits at most two runs of bins, and a run is revisited only with less than half its
    room left.
    """
    tree, room, bins, plan = OpenRoom(capacity), defaultdict(list), 0, []

    def keep(left: int, first: int, many: int) -> None:
        if many and left:
            room[left].append((first, many))
            tree.mark(left, True)

    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            space = tree.tightest(length)
            if space is None:
                space, first, many = capacity, bins, -(-left // (capacity // length))
                bins += many
            else:
                first, many = room[space].pop()
                if not room[space]:
                    tree.mark(space, False)
            each = min(space // length, left)
            full = min(many, left // each)
            plan.append((length, placed, each, first, capacity - space))
            keep(space - each * length, first, full)
            keep(space, first + full, many - full)
            placed, left = placed + full * each, left - full * each
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def token_pieces(df: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token pieces of every document: key, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document's ids are those of its whole text followed by ``end_id``. Only documents longer
    than ``capacity`` are cut, into pieces of that length and a rest. A null text counts as empty.
    """
    schema = StructType([df.schema[key], *(StructField(c, LongType()) for c in
                                           ("piece", "start", "length", "ids_crc32"))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, np.array([end_id], ID).tobytes()
        size = capacity * ID.itemsize
        for batch in batches:
            rows = []
            for row, ids in enumerate(encode([t or "" for t in batch.column(1).to_pylist()])):
                ids += end
                rows += [(row, at // size, at // ID.itemsize, len(ids[at:at + size]) // ID.itemsize,
                          zlib.crc32(ids[at:at + size])) for at in range(0, len(ids), size)]
            of, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), *map(pa.array, columns)],
                                             names=schema.names)

    return df.select(key, text).mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int = 4096, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (column ``length``).

    Best-fit decreasing over the whole table: from the longest on, each piece goes to the open
    sequence with the least room that still holds it, or opens a new one. The driver plans with
    the number of pieces of each length (at most ``capacity`` rows); every piece then finds its
    place by its length and its number among pieces of that length. Pieces of a sequence follow
    each other from offset 0 without gaps. ``pieces`` is read three times: pass a written table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit_decreasing(counts, capacity)
    shorter = np.cumsum([0, *(counts.get(length, 0) for length in range(capacity))])

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        # pieces in the order of (length, number), as the plan's rows are
        at = np.searchsorted(shorter[plan[:, 0]] + plan[:, 1], shorter[length] + number, "right") - 1
        _, first, each, bin_, offset = plan[at].T
        step = number.to_numpy() - first
        return pd.DataFrame({"sequence_id": bin_ + step // each, "offset": offset + step % each * length.to_numpy()})

    placed = F.pandas_udf(place, "sequence_id long, offset long")
    numbered = add_position(pieces, ["length"], F.pmod(F.xxhash64(*order), F.lit(SLICES)),
                            [F.col(c) for c in order], "_number", "_alike")
    return (numbered.withColumn("_place", placed("length", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(df: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise whole documents once and pack their pieces; see ``token_pieces`` and ``pack``."""
    return pack(materialize(token_pieces(df, vocabulary, capacity, end_id)), capacity)
