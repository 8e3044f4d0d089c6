"""Packs token streams into training sequences of one length.

Documents keep their order. Sequences are runs of the token stream between cut
points, which lie at document ends and sentence ends. Dynamic programming picks
the cuts with the least sum of padding and penalties for cut documents. The
padding of a sequence is linear in its start, so the best start of every
sequence is a sliding-window minimum, kept in a monotone queue.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.byte_bpe import share_codec

# What a cut costs, in tokens of padding it may save.
SENTENCE_CUT = 8
FORCED_CUT = 256
# Tokens solved at once; the last, unfinished sequence moves on to the next solve.
CHUNK_TOKENS = 1_000_000
# Pieces handed to Spark at once; their ids take the most memory.
FRAME_PIECES = 300
COLUMNS = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
           "`offset` long, ids array<int>")


def best_cuts(positions: list[int], penalties: list[int], size: int, exact: list[int]) -> list[int]:
    """Indices of the cheapest cuts from the first to the last position.

    ``positions`` rise by at most ``size`` from one to the next. A sequence of
    ``size`` tokens or of a length in ``exact`` needs no padding, any other is
    padded to ``size``.
    """
    cost, start = [0] * len(positions), [0] * len(positions)
    # For each position the cuts that lie exactly one of the lengths before it.
    ends, before = np.array(positions), defaultdict(list)
    for length in exact:
        k = np.searchsorted(ends, ends - length)
        for j in np.flatnonzero(ends[k] == ends - length).tolist():
            before[j].append(int(k[j]))
    queue = deque([(positions[0], 0)])  # (cost + position, index), both rising
    for j in range(1, len(positions)):
        p = positions[j]
        while positions[queue[0][1]] < p - size:
            queue.popleft()
        least, i = queue[0]
        least += size - p
        if j in before:
            for k in before[j]:
                if cost[k] < least:
                    least, i = cost[k], k
        cost[j], start[j] = least + penalties[j], i
        key = cost[j] + p
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts = [len(positions) - 1]
    while cuts[-1]:
        cuts.append(start[cuts[-1]])
    return cuts[::-1]


class Packer:
    """Packs the documents of one partition as they come."""

    def __init__(self, size: int, sentence_end: np.ndarray, first_id: int, with_ids: bool):
        self.size, self.sentence_end, self.with_ids = size, sentence_end, with_ids
        self.exact = [n for n in (1 << k for k in range(7, 31)) if n < size]
        self.next_id = first_id
        self.open: list[tuple] = []  # (document, its start, its tokens, ids to pack)
        self.tokens = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        self.open.append((doc_id, 0, len(ids), ids))
        self.tokens += len(ids)
        if self.tokens >= CHUNK_TOKENS:
            yield from self.solve(last=False)

    def solve(self, last: bool) -> Iterator[tuple]:
        """Pieces of all sequences, without the last one unless ``last``."""
        if not self.tokens:
            return
        ends = np.cumsum([len(d[3]) for d in self.open])
        stream = np.concatenate([d[3] for d in self.open])
        cuttable = self.sentence_end[stream]
        cuttable[ends - 1] = True
        positions = np.append(0, np.flatnonzero(cuttable) + 1)
        gaps = np.diff(positions)
        forced = [np.arange(positions[i] + self.size, positions[i + 1], self.size)
                  for i in np.flatnonzero(gaps > self.size)]
        penalties = np.full(len(stream) + 1, SENTENCE_CUT)
        penalties[ends] = 0
        if forced:
            forced = np.concatenate(forced)
            penalties[forced] = FORCED_CUT
            positions = np.union1d(positions, forced)
        cuts = positions[best_cuts(positions.tolist(), penalties[positions].tolist(), self.size, self.exact)]
        keep_from = int(cuts[-1] if last else cuts[-2])
        yield from self._pieces(cuts[cuts <= keep_from].tolist(), ends)
        rest, begin = [], 0
        for (doc_id, start, total, ids), end in zip(self.open, ends.tolist()):
            if end > keep_from:
                skip = max(0, keep_from - begin)
                rest.append((doc_id, start + skip, total, ids[skip:]))
            begin = end
        self.open, self.tokens = rest, len(stream) - keep_from

    def _pieces(self, cuts: list[int], ends: np.ndarray) -> Iterator[tuple]:
        ends = ends.tolist()
        d, begin = 0, 0
        for a, b in zip(cuts, cuts[1:]):
            at = a
            while at < b:
                doc_id, start, total, ids = self.open[d]
                stop = min(b, ends[d])
                part = ids[at - begin:stop - begin]
                yield (doc_id, start + at - begin, stop - at, zlib.crc32(part.tobytes()), total,
                       self.next_id, at - a, part.view("<i4") if self.with_ids else None)
                at = stop
                if stop == ends[d]:
                    begin, d = stop, d + 1
            self.next_id += 1


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence.

    Every text is tokenized whole and followed by ``end_id``; a null or empty
    text is ``end_id`` alone. Each token lies in exactly one piece. Columns:
    ``id_col``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32`` (of the piece's ids as little-endian unsigned
    32-bit integers, to verify a stored copy), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` (null unless
    ``with_ids``). Sequences are to be padded to ``size`` unless their length
    is a power of two. Each partition is packed on its own in its row order,
    so nothing is shuffled and a lost task is redone alone; repeated rows are
    packed as often as they come. An empty table gives no rows.
    """
    codec = share_codec(docs.sparkSession, vocabulary)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = codec.value.pieces
        ends = np.zeros(max(pieces) + 1, bool)
        ends[[i for i, b in pieces.items() if b.rstrip(b" \"')")[-1:] in (b".", b"!", b"?") or b"\n" in b]] = True
        packer = Packer(size, ends, TaskContext.get().partitionId() << 33, with_ids)

        def rows(batch: pd.DataFrame) -> Iterator[tuple]:
            for doc_id, ids in zip(batch["id"], codec.value.encode(batch["text"])):
                yield from packer.add(doc_id, np.append(ids, np.uint32(end_id)).astype("<u4"))

        for batch in batches:
            yield from map(frame, batched(rows(batch), FRAME_PIECES))
        yield from map(frame, batched(packer.solve(last=True), FRAME_PIECES))

    def frame(rows: tuple[tuple, ...]) -> pd.DataFrame:
        found = pd.DataFrame(list(rows), columns=names)
        return found.astype({c: "int64" for c in names[1:-1]})

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"`{id_col}` {kind}, {COLUMNS}"
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    packed = picked.mapInPandas(pack, schema)
    return packed if with_ids else packed.drop("ids")
