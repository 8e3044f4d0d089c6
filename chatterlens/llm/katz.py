"""Katz back-off language model over words, learned from and applied to a corpus.

The probability of a word after another is its discounted count; a pair never
seen backs off to the word's own discounted count, times a weight that makes
the probabilities after each word sum to exactly 1. Discounts are Good-Turing's
for small counts. A word never seen has what the discounts of all words leave.

The corpus is cut into blocks of documents. Each block asks for the counts of
its distinct words and pairs, which lie in tables partitioned by key, so what
moves is far less than one row per word, and no table has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.session import new_work_dir, ship_package

BLOCK_CHARS = 4_500_000
CHUNK_CHARS = 1_500_000
PART_TOKENS = 2_000_000
# Counts up to this one get Good-Turing discounts; larger ones lose as much as it does.
GOOD_TURING_UP_TO = 5
END, BEGIN = np.uint64(1), np.uint64(2)
BASE = 0x9E3779B97F4A7C15
BLANKS = b" \t\n\v\f\r"
STATS = [f"n{r}" for r in range(1, GOOD_TURING_UP_TO + 2)] + ["types", "total"]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every token (``END`` after each text), and each text's number of tokens.

    The hash of a word is a polynomial of its bytes, taken from running sums
    over the whole chunk.
    """
    raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    blank = np.isin(raw, list(BLANKS))
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    powers, inverse = _powers_for(len(raw))
    sums = np.append(np.uint64(0), np.cumsum(raw * powers[:len(raw)], dtype=np.uint64))
    hashes = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    of_text = np.searchsorted(text_ends, starts - 1, side="right")
    tokens = np.full(len(hashes) + len(texts), END)
    tokens[np.arange(len(hashes)) + of_text] = hashes
    return tokens, np.bincount(of_text, minlength=len(texts)) + 1


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, at least ``n`` of each."""
    size = max(1 << 21, 1 << (n - 1).bit_length())
    if size not in _POWERS:
        both = []
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            both.append(np.cumprod(powers, dtype=np.uint64))
        _POWERS.clear()
        _POWERS[size] = tuple(both)
    return _POWERS[size]


def packed(values: np.ndarray, width: int = 8) -> bytes:
    """Values byte by byte, all first bytes first: small or sorted values then compress well."""
    return np.ascontiguousarray(values, f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def unpacked(raw: bytes, width: int = 8) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(f"<u{width}").ravel()


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one block each: its documents' ids, flags and token counts, distinct words, tokens."""
    parts, chars, number = [], 0, TaskContext.get().partitionId() << 20

    def block() -> pd.DataFrame:
        docs = pd.concat([p[0] for p in parts])
        words, tokens = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True)
        return pd.DataFrame({
            "block": [number], "ids": [docs["id"].tolist()], "learned": [docs["learned"].tolist()],
            "lengths": [np.concatenate([p[2] for p in parts]).tolist()],
            "words": [packed(np.diff(words, prepend=np.uint64(0)))], "tokens": [packed(tokens, 4)],
            "n_tokens": [len(tokens)], "n_learned": [int(docs["learned"].sum())]})

    for batch in batches:
        sizes = np.cumsum([len(t or "") for t in batch["text"]])
        cuts = [0, *(np.flatnonzero(np.diff(sizes // CHUNK_CHARS)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            texts = [(t or "").encode().lower() for t in batch["text"].iloc[a:b]]
            parts.append((batch.iloc[a:b][["id", "learned"]], *token_hashes(texts)))
            chars += sum(map(len, texts)) + 2 * (b - a)
            if chars >= BLOCK_CHARS:
                yield block()
                parts, chars, number = [], 0, number + 1
    if parts:
        yield block()


class Block:
    """A block's tokens with their distinct words and pairs."""

    def __init__(self, row):
        self.lengths = np.array(row.lengths, np.int64)
        self.words = np.cumsum(unpacked(row.words), dtype=np.uint64)
        self.tokens = unpacked(row.tokens, 4).astype(np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.before = np.append(-1, self.tokens[:-1])
        self.before[self.first] = -1
        self.of_text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.learned = np.array(row.learned, bool)[self.of_text]
        keys = _mixed(np.append(self.words, BEGIN)[self.before] * np.uint64(0xC2B2AE3D27D4EB4F)
                      + self.words[self.tokens])
        self.pairs, self.pair_at, self.pair_of = np.unique(keys, return_index=True, return_inverse=True)

    def asked(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Keys of words (0) and pairs (1), each with its count in the documents learned from."""
        yield 0, self.words, np.bincount(self.tokens[self.learned], minlength=len(self.words))
        yield 1, self.pairs, np.bincount(self.pair_of[self.learned], minlength=len(self.pairs))


def _count_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts of the keys of one part, for each block in the order it asked.

    The lowest bit tells the one block that speaks for a key.
    """
    rows = rows.sort_values("block")
    asked = [np.cumsum(unpacked(k), dtype=np.uint64) for k in rows["keys"]]
    keys, first, which = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    counts = np.bincount(which, np.concatenate([unpacked(c) for c in rows["counts"]])).astype(np.int64)
    found = counts[which] << 1
    found[first] |= 1
    few = np.bincount(counts[counts <= GOOD_TURING_UP_TO + 1], minlength=GOOD_TURING_UP_TO + 2)[1:]
    answer = rows[["kind", "part", "block"]].assign(
        found=[packed(x) for x in np.split(found, np.cumsum([len(a) for a in asked])[:-1])])
    stats = dict(zip(STATS, [*few.tolist(), int((counts > 0).sum()), int(counts.sum())]))
    for name, value in stats.items():
        answer[name] = [value] + [0] * (len(answer) - 1)
    return answer


class Discounts:
    """Good-Turing discounted counts."""

    def __init__(self, stats: dict[str, int]):
        n = [stats[f"n{r}"] for r in range(1, GOOD_TURING_UP_TO + 2)]
        k = GOOD_TURING_UP_TO
        common = (k + 1) * n[k] / n[0] if n[0] else 0
        self.lost = np.zeros(k + 1)
        for r in range(1, k + 1):
            usual = 0.5 / r
            share = (r + 1) * n[r] / (r * n[r - 1]) if n[r - 1] else 1
            kept = (share - common) / (1 - common) if common < 1 else 1
            # Too few types make the estimate useless; half a count is lost then.
            self.lost[r] = r * (1 - kept) if 0 < kept < 1 else r * usual
        self.total = stats["total"]
        few = sum(n[:k])
        self.left = float(np.dot(self.lost[1:], n[:k]) + self.lost[k] * (stats["types"] - few))

    def lost_of(self, counts: np.ndarray) -> np.ndarray:
        return self.lost[np.minimum(counts, GOOD_TURING_UP_TO)]


def katz_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every document by a model of those for which ``held_out`` is false.

    Tokens are words between ASCII white space, with A to Z in lower case, and
    one end per text; a null text has the end only. Columns: ``id_col``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens met in learning),
    ``train_tokens``, ``base_score`` (of single words with 0.1 added to all
    counts) and ``score``, both log10 probabilities of the whole text. Repeated
    rows are documents of their own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "katz")
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.coalesce(~held_out, F.lit(True)).alias("learned"))
    id_type = picked.schema["id"].dataType.simpleString()
    picked.mapInPandas(_blocks, f"block long, ids array<{id_type}>, learned array<boolean>, lengths array<int>, "
                                "words binary, tokens binary, n_tokens long, n_learned long") \
        .write.option("compression", "zstd").parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    tokens, texts = blocks.agg(F.sum("n_tokens"), F.sum("n_learned")).first()
    bits = np.uint64(max(1, ((tokens or 1) // PART_TOKENS).bit_length()))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                for kind, keys, counts in Block(row).asked():
                    part = (keys >> (np.uint64(64) - bits)).astype(np.int64)
                    for i, j in _runs(part):
                        yield pd.DataFrame({"kind": [kind], "part": part[i], "block": row.block,
                                            "keys": packed(np.diff(keys[i:j], prepend=np.uint64(0))),
                                            "counts": packed(counts[i:j])})

    asked = blocks.mapInPandas(ask, "kind int, part long, block long, keys binary, counts binary")
    asked.groupBy("kind", "part").applyInPandas(
        _count_part, "kind int, part long, block long, found binary, " + ", ".join(f"{s} long" for s in STATS)) \
        .write.option("compression", "zstd").parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    stats = {r.kind: r.asDict() for r in counts.groupBy("kind").agg(*[F.sum(s).alias(s) for s in STATS]).collect()}
    if not stats:
        stats = {0: dict.fromkeys(STATS, 0), 1: dict.fromkeys(STATS, 0)}
    words, pairs = Discounts(stats[0]), Discounts(stats[1])
    types, total = stats[0]["types"], stats[0]["total"]

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(rows.itertuples())
        block = Block(row)
        answers = answers.sort_values(["kind", "part"])
        word_counts, pair_found = (np.concatenate([unpacked(f) for f in answers.loc[answers["kind"] == k, "found"]])
                                   .astype(np.int64) for k in (0, 1))
        word_counts >>= 1
        n_word = word_counts[block.tokens]
        unknown = words.left / total if total else 1.0
        chance = np.where(word_counts > 0, (word_counts - words.lost_of(word_counts)) / max(1, total), unknown)
        after = np.append(word_counts, texts)[block.before]
        n_pair = (pair_found >> 1)[block.pair_of]
        seen, backed = n_pair > 0, (n_pair == 0) & (after > 0)
        logs = np.log10(np.where(seen, n_pair - pairs.lost_of(n_pair), chance[block.tokens]))
        logs -= np.where(after > 0, np.log10(np.maximum(1, after)), 0)
        base = np.log10((n_word + 0.1) / (total + 0.1 * (types + 1)))
        n = len(block.lengths)
        number = (row.block << 24) + np.arange(n)
        scored = pd.DataFrame({
            "number": number, "id": row.ids, "held_out": ~np.array(row.learned, bool), "n_tokens": block.lengths,
            "n_known": np.bincount(block.of_text[n_word > 0], minlength=n),
            "base": np.bincount(block.of_text, base, n), "score": np.bincount(block.of_text, logs, n)})
        names = np.append(block.words, BEGIN).view(np.int64)
        # What the pairs after a word leave, and the single-word chances they cover.
        own = block.pair_at[(pair_found & 1 == 1) & (pair_found > 1)]
        before = block.before[own] % len(names)
        lost = np.bincount(before, pairs.lost_of(n_pair[own]), len(names))
        covered = np.bincount(before, chance[block.tokens[own]], len(names))
        used = np.flatnonzero(lost)
        left = pd.DataFrame({"history": names[used], "base": covered[used], "score": lost[used]})
        wanted = pd.DataFrame({"history": names[block.before[backed]], "number": number[block.of_text[backed]]})
        wanted = wanted.groupby(["history", "number"]).size().rename("n_tokens").reset_index()
        return pd.concat([scored.assign(kind=0), left.assign(kind=1), wanted.assign(kind=2)]).reindex(
            columns=columns).astype({c: "Int64" for c in ("number", "history", "n_tokens", "n_known")})

    columns = ["kind", "number", "id", "held_out", "n_tokens", "n_known", "base", "score", "history"]
    blocks.groupBy("block").cogroup(counts.select("kind", "part", "block", "found").groupBy("block")).applyInPandas(
        score, f"kind int, number long, id {id_type}, held_out boolean, n_tokens long, n_known long, "
               "base double, score double, history long") \
        .write.partitionBy("kind").option("compression", "zstd").parquet(f"{folder}/scored")
    scored = spark.read.schema(f"number long, id {id_type}, held_out boolean, n_tokens long, n_known long, base double, "
                               "score double, history long, kind int").parquet(f"{folder}/scored")
    wanted = scored.where("kind = 2").select("history", "number", "n_tokens")
    weights = scored.where("kind = 1").groupBy("history").agg(
        F.log10(F.sum("score") / (1 - F.sum("base"))).alias("weight"))
    backed = wanted.join(weights, "history").groupBy("number").agg(F.sum(F.col("weight") * F.col("n_tokens")).alias("more"))
    return scored.where("kind = 0").join(backed, "number", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))


def _runs(part: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)
