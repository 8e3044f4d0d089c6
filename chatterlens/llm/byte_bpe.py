"""Byte-level BPE encoding and decoding of text columns.

A text is cut into pieces (contractions, words, numbers, symbols and white
space, each word with the space before it) by a small automaton. Every code
point is looked up as a transition function over the automaton's states.
Composing functions is associative, so the states at all positions come from
a blocked prefix scan over arrays, without a regular expression and without a
Python step per character. Each distinct piece is merged by the
vocabulary's ranks once and remembered; all others are found in a hash table over
arrays by their bytes, and their ids are gathered together. Decoding gathers
bytes in the same way: one buffer holds those of all tokens, with the offset and
length of each.

A null text counts as empty. Texts are encoded whole, whatever their length.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.session import ship_package

# States after a code point: nothing open, a word, a number, symbols, white
# space, a space that joins the next piece, two or one contraction letters due.
CLOSED, WORD, NUMBER, SYMBOLS, SPACES, JOINING, DUE_2, DUE_1 = range(8)
# What a code point is. A "last" space is one before something else than space.
LETTER, DIGIT, SYMBOL, LAST_BLANK, LAST_SPACE, SPACE, SHORT_QUOTE, LONG_QUOTE = range(8)
# Every kind also exists as "first of its text", which forgets the state before.
FIRST = 8
BLOCK = 256
CHUNK_CHARS = 2_000_000
CACHED_PIECES = 1_000_000
# Ids whose bytes are gathered at once, which bounds the memory for their places.
GATHERED_IDS = 200_000
# Pieces up to this many bytes are found by their bytes in two words, longer ones in a dictionary.
SHORT_PIECE = 15
LONG_PIECE = 40
NO_PAIR = 1 << 40
# Keeps the first 0 to 8 bytes of a 64-bit word.
WORD_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The last byte of a short piece's words is its length; a long piece has this instead.
NO_LENGTH = np.uint64(255 << 56)


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether the code point starts a piece."""
    if kind == LETTER and state in (DUE_2, DUE_1):
        return (DUE_1 if state == DUE_2 else CLOSED), False
    if kind in (SHORT_QUOTE, LONG_QUOTE):
        if state in (SYMBOLS, JOINING):
            return SYMBOLS, False
        return (DUE_1 if kind == SHORT_QUOTE else DUE_2), True
    if kind in (LETTER, DIGIT, SYMBOL):
        own = (WORD, NUMBER, SYMBOLS)[kind]
        return own, state not in (own, JOINING)
    if kind == SPACE:
        return SPACES, state != SPACES
    return (JOINING if kind == LAST_BLANK else CLOSED), True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function number by kind, composition table, results by function and
    state, and piece starts by state and kind.

    The functions are closed under composition, which leaves a small set, so
    one lookup composes two of them.
    """
    steps = [tuple(_step(s, k)[0] for s in range(8)) for k in range(8)]
    steps += [(f[CLOSED],) * 8 for f in steps]
    found = dict.fromkeys(steps)
    queue = list(found)
    for f in queue:
        for g in steps:
            both = tuple(g[s] for s in f)
            if both not in found:
                found[both] = None
                queue.append(both)
    number = {f: i for i, f in enumerate(found)}
    compose = np.array([[number[tuple(g[s] for s in f)] for g in found] for f in found], np.uint16)
    starts = np.array([[_step(CLOSED if k >= FIRST else s, k % FIRST)[1] for k in range(16)]
                       for s in range(8)])
    return np.array([number[f] for f in steps], np.uint16), compose, np.array(list(found), np.uint8), starts


def _scan(functions: np.ndarray) -> np.ndarray:
    """The state before each position, starting closed."""
    _, compose, results, _ = _automaton()
    n, size = len(functions), len(compose)
    flat = compose.ravel()
    if n <= BLOCK:
        states, state = np.zeros(n, np.uint8), CLOSED
        for i, f in enumerate(functions.tolist()):
            states[i] = state
            state = results[f, state]
        return states
    blocks = -(-n // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint16)
    padded[:n] = functions
    rows = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    for j in range(1, BLOCK):
        rows[j] = flat[rows[j - 1].astype(np.int32) * size + rows[j]]
    entry = _scan(rows[-1])
    after = results.ravel()[rows.astype(np.int32) * 8 + entry]
    before = np.vstack([entry[None], after[:-1]])
    return before.T.ravel()[:n]


@lru_cache(maxsize=1)
def _code_point_kinds() -> np.ndarray:
    """Letter, digit, symbol or space for each code point."""
    import regex

    kinds = np.full(0x110000, SYMBOL, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\s+", SPACE)):
        for m in regex.finditer(pattern, every):
            kinds[ord(every[m.start()]):ord(every[m.end() - 1]) + 1] = kind
    return kinds


def piece_starts(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Positions in ``codes`` (code points of many texts) where pieces start.

    ``firsts`` holds the position of the first code point of each text.
    """
    kinds = _code_point_kinds()[codes]
    space = kinds == SPACE
    first = np.zeros(len(codes) + 1, bool)
    first[firsts] = first[-1] = True
    last = space & ~np.append(space[1:], False) & ~first[1:]
    kinds[last] = LAST_SPACE
    kinds[last & (codes == ord(" "))] = LAST_BLANK
    quotes = np.flatnonzero(codes == ord("'"))
    if len(quotes):
        padded = np.append(codes, [0, 0])
        one = np.where(first[quotes + 1], 0, padded[quotes + 1])
        two = np.where(first[np.minimum(quotes + 2, len(codes))], 0, padded[quotes + 2])
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_QUOTE
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        kinds[quotes[np.any([(one == a) & (two == b) for a, b in pairs], axis=0)]] = LONG_QUOTE
    kinds[firsts] += FIRST
    by_kind, _, _, starts = _automaton()
    return np.flatnonzero(starts.ravel()[_scan(by_kind[kinds]).astype(np.int16) * 16 + kinds])


def _pair_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that joins into a token: sorted pair keys and joined ids."""
    pairs = {(ranks[t[:i]] << 32) + ranks[t[i:]]: joined for t, joined in ranks.items()
             for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
    keys = np.fromiter(pairs, np.int64, len(pairs))
    order = np.argsort(keys)
    return keys[order], np.fromiter(pairs.values(), np.int64, len(pairs))[order]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Joins the adjacent pair of lowest rank, leftmost first, until none has a rank.

    A heap holds the pairs, so a piece of many thousand bytes stays cheap.
    """
    end = len(piece)
    size = [1] * end  # bytes of the part that starts here; 0: part of another
    before = list(range(-1, end - 1))

    def pair(i: int) -> int | None:
        j = i + size[i]
        return ranks.get(piece[i:j + size[j]]) if j < end else None

    heap = [(r, i, 2) for i in range(end - 1) if (r := pair(i)) is not None]
    heapify(heap)
    while heap:
        _, i, length = heappop(heap)
        j = i + size[i]
        if not size[i] or j >= end or size[i] + size[j] != length:
            continue
        size[i], size[j] = length, 0
        if i + length < end:
            before[i + length] = i
        for k in (before[i], i):
            if k >= 0 and (r := pair(k)) is not None:
                heappush(heap, (r, k, size[k] + size[k + size[k]]))
    return [ranks[piece[i:i + size[i]]] for i in range(end) if size[i]]


class WordTable:
    """Finds the number of a pair of 64-bit words; numbers rise in the order of insertion."""

    def __init__(self, slots: int = 1 << 12):
        self.slots = np.full(slots, -1, np.int32)
        self.low, self.high = np.empty(slots // 2, np.uint64), np.empty(slots // 2, np.uint64)
        self.used = 0

    def _slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        mixed = (low ^ (high * np.uint64(0xC2B2AE3D27D4EB4F))) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(32)).astype(np.int64) & (len(self.slots) - 1)

    def find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The number of each pair of words, -1 if it is not in the table."""
        slots = self._slots(low, high)
        found = self.slots[slots]
        open_ = np.flatnonzero((found >= 0) & ((self.low[found] != low) | (self.high[found] != high)))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.slots) - 1)
            at = self.slots[slots[open_]]
            found[open_] = at
            open_ = open_[(at >= 0) & ((self.low[at] != low[open_]) | (self.high[at] != high[open_]))]
        return found

    def add(self, low: np.ndarray, high: np.ndarray) -> None:
        """Numbers new pairs, which must differ from one another."""
        total = self.used + len(low)
        if total > len(self.low):
            size = 1 << (2 * total - 1).bit_length()
            old = self.low[:self.used], self.high[:self.used]
            self.slots = np.full(size, -1, np.int32)
            self.low, self.high = np.empty(size // 2, np.uint64), np.empty(size // 2, np.uint64)
            self.used = 0
            low, high = np.append(old[0], low), np.append(old[1], high)
        numbers = np.arange(self.used, total, dtype=np.int32)
        self.low[numbers], self.high[numbers] = low, high
        slots, self.used = self._slots(low, high), total
        while len(numbers):
            free = self.slots[slots] < 0
            self.slots[slots[free]] = numbers[free]
            left = self.slots[slots] != numbers
            slots, numbers = (slots[left] + 1) & (len(self.slots) - 1), numbers[left]


def gather(values: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``values[first:first + count]`` over all pairs of both arrays."""
    ends = np.cumsum(counts)
    at = np.repeat(firsts - (ends - counts), counts)
    at += np.arange(len(at))
    return values[at]


class IdLists:
    """Numbered lists of ids, one after the other in one array."""

    def __init__(self):
        self.ids, self.used = np.empty(1 << 12, np.uint32), 0
        self.firsts, self.counts = np.empty((2, 1 << 12), int)
        self.lists = 0

    def add(self, rows: np.ndarray) -> None:
        """Adds each row of a table of ids as a list."""
        lists, used = self.lists + len(rows), self.used + rows.size
        if used > len(self.ids):
            self.ids = np.append(self.ids, np.empty(2 * used, np.uint32))
        if lists > len(self.firsts):
            more = np.empty(2 * lists, np.int64)
            self.firsts, self.counts = np.append(self.firsts, more), np.append(self.counts, more)
        self.ids[self.used:used] = rows.ravel()
        self.firsts[self.lists:lists] = np.arange(self.used, used, rows.shape[1])
        self.counts[self.lists:lists] = rows.shape[1]
        self.lists, self.used = lists, used


class ByteStrings:
    """A byte string for each id, all in one buffer, with the offset and length of each."""

    def __init__(self, strings: dict[int, bytes]):
        self.buffer = np.frombuffer(b"".join(strings.values()), np.uint8)
        sizes = np.array([len(b) for b in strings.values()])
        self.lengths, self.offsets = np.zeros((2, max(strings) + 1), np.int64)
        self.lengths[list(strings)], self.offsets[list(strings)] = sizes, np.cumsum(sizes) - sizes

    def joined(self, ids: np.ndarray) -> bytes:
        """The strings of ``ids`` one after the other, gathered in parts of bounded size."""
        parts = (ids[i:i + GATHERED_IDS] for i in range(0, len(ids), GATHERED_IDS))
        return b"".join(gather(self.buffer, self.offsets[p], self.lengths[p]).tobytes() for p in parts)


class ByteBpe:
    """Encodes and decodes texts with one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = {i: b for b, i in ranks.items()}
        keys, self.pair_ids = _pair_table(ranks)
        self.pairs = WordTable()
        self.pairs.add((keys >> 32).astype(np.uint64), (keys & 0xFFFFFFFF).astype(np.uint64))
        self.pair_ids = np.append(self.pair_ids, NO_PAIR)
        self.bytes_to_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # What joins two single bytes, which every piece starts from.
        self.byte_pairs = np.array([ranks.get(bytes([a, b]), NO_PAIR) for a in range(256) for b in range(256)])
        self.token_bytes = ByteStrings(self.pieces)
        self._forget()

    def _forget(self) -> None:
        """Starts anew with no pieces remembered."""
        # The number of each piece by its bytes, and the ids of each number.
        self.known, self.long = WordTable(), {}
        self.piece_ids = IdLists()

    def _learn(self, pieces: Iterable[bytes]) -> None:
        """Merges new pieces, those of one length together, and remembers them."""
        by_length: dict[int, list[bytes]] = {}
        for piece in pieces:
            by_length.setdefault(len(piece), []).append(piece)
        for length, same in by_length.items():
            if length > LONG_PIECE:
                for piece in same:
                    self._remember([piece], length, np.array([merge(piece, self.ranks)], np.uint32))
            else:
                self._merge_together(np.array(same, object), length)

    def _remember(self, pieces: list[bytes], length: int, ids: np.ndarray) -> None:
        """Keeps the ids of pieces of one length, a row for each."""
        if length > SHORT_PIECE:
            numbers = range(self.known.used, self.known.used + len(pieces))
            self.long.update(zip(pieces, numbers))
            low, high = np.array(numbers, np.uint64), np.full(len(pieces), NO_LENGTH)
        else:
            padded = np.zeros((len(pieces), 16), np.uint8)
            padded[:, :length] = np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, length)
            padded[:, 15] = length
            low, high = padded.view("<u8").T
        self.known.add(low, high)
        self.piece_ids.add(ids)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id, which is also the rank, of each joined pair; NO_PAIR if it is no token."""
        return self.pair_ids[self.pairs.find(left.astype(np.uint64), right.astype(np.uint64))]

    def _merge_together(self, pieces: np.ndarray, length: int) -> None:
        """Merges many pieces of one length: one pair in each of them at a time."""
        raw = np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, length)
        ids = self.bytes_to_ids[raw]
        which = np.arange(len(pieces))
        costs = self.byte_pairs[raw[:, :-1].astype(np.int32) * 256 + raw[:, 1:]]
        while len(which):
            width = ids.shape[1]
            best = costs.argmin(axis=1) if width > 1 else None
            done = np.ones(len(which), bool) if best is None else costs[np.arange(len(which)), best] == NO_PAIR
            if done.any():
                self._remember(pieces[which[done]].tolist(), length, ids[done])
            if done.all():
                return
            if done.any():
                ids, costs, which, best = ids[~done], costs[~done], which[~done], best[~done]
            rows = np.arange(len(which))
            ids[rows, best] = costs[rows, best]
            keep = np.ones(ids.shape, bool)
            keep[rows, best + 1] = False
            ids = ids[keep].reshape(len(rows), width - 1)
            keep = np.ones(costs.shape, bool)
            keep[rows, best] = False
            costs = costs[keep].reshape(len(rows), width - 2)
            for at in (best - 1, best):
                fits = np.flatnonzero((at >= 0) & (at < width - 2))
                costs[fits, at[fits]] = self._joined(ids[fits, at[fits]], ids[fits, at[fits] + 1])

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        chunk: list[str] = []
        chars = 0
        for text in texts:
            chunk.append(text or "")
            chars += len(chunk[-1])
            if chars >= CHUNK_CHARS:
                yield from self._encode_chunk(chunk)
                chunk, chars = [], 0
        yield from self._encode_chunk(chunk)

    def _encode_chunk(self, texts: list[str]) -> Iterator[np.ndarray]:
        joined = "".join(texts)
        raw = joined.encode()
        if not raw:
            yield from (np.empty(0, np.uint32) for _ in texts)
            return
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) for t in texts])
        firsts = np.unique(np.append(0, ends[:-1]))
        starts = piece_starts(codes, firsts[firsts < len(codes)])
        by_text = np.searchsorted(starts, ends)
        if len(raw) > len(codes):
            width = 1 + (codes > 0x7F) + (codes > 0x7FF).astype(np.int8) + (codes > 0xFFFF)
            starts = (np.cumsum(width) - width)[starts]
        ids, counts = self._ids_of_pieces(raw, starts, np.diff(starts, append=len(raw)))
        cuts = np.append(0, np.cumsum(counts))[by_text].tolist()
        for a, b in zip([0, *cuts], cuts):
            yield ids[a:b]

    def _ids_of_pieces(self, raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each has."""
        if self.known.used > CACHED_PIECES:
            self._forget()
        # The 64-bit word that starts at each byte.
        words = np.ndarray(len(raw) + 9, "<u8", raw + bytes(16), strides=(1,))
        low = words[starts] & WORD_MASKS[np.minimum(lengths, 8)]
        high = words[np.minimum(starts + 8, len(raw))] & WORD_MASKS[np.clip(lengths - 8, 0, 7)]
        high |= lengths.astype(np.uint64) << np.uint64(56)
        numbers = self.known.find(low, high)
        long = np.flatnonzero(lengths > SHORT_PIECE)
        long_pieces = [raw[i:i + n] for i, n in zip(starts[long].tolist(), lengths[long].tolist())]
        numbers[long] = 0
        new = np.flatnonzero(numbers < 0)
        fresh = {raw[i:i + n] for i, n in zip(starts[new].tolist(), lengths[new].tolist())}
        self._learn(fresh.union(set(long_pieces).difference(self.long)))
        numbers[new] = self.known.find(low[new], high[new])
        numbers[long] = [self.long[piece] for piece in long_pieces]
        counts = self.piece_ids.counts[numbers]
        return gather(self.piece_ids.ids, self.piece_ids.firsts[numbers], counts), counts

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return self.token_bytes.joined(ids)

    @cached_property
    def decimals(self) -> ByteStrings:
        """Every id in decimal digits, with a comma behind it."""
        return ByteStrings({i: b"%d," % i for i in self.pieces})


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Reads a rank file (base64 and rank per line) or a tokenizer's JSON file."""
    if "://" in path:
        raw = spark.read.format("binaryFile").load(path).select("content").first()[0]
    else:
        with open(path, "rb") as f:
            raw = f.read()
    if not raw.lstrip().startswith(b"{"):
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, raw.splitlines())}
    content = json.loads(raw)
    special = {t["content"] for t in content.get("added_tokens", [])}
    # The JSON form writes bytes that don't print as the code points from 256 on.
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    as_byte = {chr(b): b for b in printing}
    as_byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printing)}
    return {bytes(as_byte[c] for c in piece): i for piece, i in content["model"]["vocab"].items()
            if piece not in special}


def share_codec(spark: SparkSession, path: str) -> Broadcast:
    """Broadcasts the vocabulary (its size is fixed); workers keep their piece cache with it."""
    ship_package(spark)
    return spark.sparkContext.broadcast(ByteBpe(read_ranks(spark, path)))


def encoded(text: Column, codec: Broadcast) -> Column:
    """The token ids of ``text`` as ``array<int>``; a null text gives no ids."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = list(codec.value.encode(t.as_py() for t in texts))
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        flat = np.concatenate([*found, np.empty(0, "<u4")]).astype("<u4").view("<i4")
        return pa.ListArray.from_arrays(ends, pa.array(flat))

    return encode(text)


def decoded(ids: Column, codec: Broadcast) -> Column:
    """The bytes that token ids stand for; null ids give null."""
    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array((codec.value.decode(r.values.to_numpy()) if r.is_valid else None for r in rows), pa.binary())

    return decode(ids)


def round_trip_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encodes and decodes every text and returns its token count and digests.

    Columns: ``id_col``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded bytes), to compare two
    runs or two tokenizers without keeping the ids. Rows keep their number:
    repeated rows give repeated results.
    """
    codec = share_codec(docs.sparkSession, vocabulary)

    # Encoded, decoded and digested in one pass, so that no ids or copies of texts go back to Spark.
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        found = [(len(ids), sha256(codec.value.decimals.joined(ids)[:-1]).hexdigest(),
                  sha256(codec.value.decode(ids)).hexdigest()) for ids in codec.value.encode(t.as_py() for t in texts)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.StructArray.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.string()))],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), digests(F.col(text_col)).alias("found")).select(id_col, "found.*")
