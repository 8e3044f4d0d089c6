"""Rejects documents whose make-up diverges from their language's usual text.

Two histograms describe a document: its kinds of characters and its use of
common words. Both are compared by Jensen-Shannon distance with the reference of
the document's language; without a known language, with that of the language
nearest by both together. Plain length and repetition rules come first.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.session import new_work_dir, ship_package

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
CAPITAL, WORD, BLANK, SYMBOL, OTHER = range(5)
KINDS = 5

MIN_WORDS = 50  # shorter documents fail the base rules
MAX_REPEAT_SHARE = 0.5
COMMON_WORDS = 40  # per language
MAX_CHARACTER_DISTANCE = 0.12
MAX_WORD_DISTANCE = 0.3
# A word counts as common in a batch from this share of the batch's words. So a
# corpus count misses at most this share of all words.
COUNTED_SHARE = 1e-4
CHUNK_CHARS = 4_000_000

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        if category[0] in "LMN":
            kinds[code] = CAPITAL if category in ("Lu", "Lt") else WORD
    kinds[[ord(c) for c in BLANKS]] = BLANK
    kinds[[ord(c) for c in SYMBOLS]] = SYMBOL
    return kinds


def _chunks(texts: pd.Series) -> Iterator[list[str]]:
    chunk, chars = [], 0
    for text in texts:
        chunk.append(text or "")
        chars += len(chunk[-1])
        if chars > CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
    if chunk:
        yield chunk


def character_counts(texts: list[str]) -> np.ndarray:
    """Code points of each kind, one row per text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    of_text = np.repeat(np.arange(len(texts)) * KINDS, [len(t) for t in texts])
    found = np.bincount(of_text + _character_kinds()[codes], minlength=len(texts) * KINDS)
    return found.reshape(-1, KINDS)


def repeated_words(words: np.ndarray, of_text: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the words that lie in a three-word window found twice or more in it."""
    if len(words) < 4:
        return np.zeros(texts, np.int64)
    mix = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]
    same = of_text[2:] == of_text[:-2]
    windows = np.flatnonzero(same)
    keys = words[:-2] * mix[0] + words[1:-1] * mix[1] + words[2:] * mix[2] + of_text[2:].astype(np.uint64) * mix[3]
    keys = keys[windows]
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    twice = windows[order[np.append(equal, False) | np.append(False, equal)]]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[twice + k] = True
    return np.bincount(of_text[covered], minlength=texts)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def js_distance(p: np.ndarray, q: np.ndarray, noise: np.ndarray | float = 0.0) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of the last axis, less the divergence that ``noise`` explains."""
    middle = (p + q) / 2

    def surprise(x: np.ndarray) -> np.ndarray:
        ratio = np.divide(x, middle, out=np.ones_like(middle), where=(x > 0) & (middle > 0))
        return (x * np.log2(ratio)).sum(axis=-1)

    return np.sqrt(np.maximum(0, (surprise(p) + surprise(q)) / 2 - noise))


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict:
    """Usual character kinds and common words of each value of ``lang_col``.

    All documents count. Character kinds are medians over documents, so junk
    pages don't shift them; rows without a language form one group.
    """
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for texts in _chunks(rows["text"]):
                    kinds = character_counts(texts)
                    kinds = kinds[kinds.sum(axis=1) > 0]
                    yield pd.DataFrame(kinds / kinds.sum(axis=1, keepdims=True), columns=shares).assign(lang=lang)
                    words = Counter(chain.from_iterable(t.encode().split() for t in texts))
                    total = sum(words.values())
                    counted = [(w, n) for w, n in words.items() if n >= total * COUNTED_SHARE]
                    yield pd.DataFrame({"lang": lang, "word": [w for w, _ in counted] + [None],
                                        "n": [n for _, n in counted] + [total]})

    spark = docs.sparkSession
    ship_package(spark)
    picked = docs.select(F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit("")).alias("lang"))
    shares = [f"kind{k}" for k in range(KINDS)]
    schema = "lang string, word binary, n long, " + ", ".join(f"{c} double" for c in shares)

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in profile(batches):
            yield part.reindex(columns=["lang", "word", "n", *shares]).astype({"n": "Int64", "word": object}).replace(
                {"word": {np.nan: None}})

    folder = new_work_dir(spark, "language-profiles")
    picked.mapInPandas(complete, schema).write.parquet(folder)
    profiles = spark.read.parquet(folder)
    medians = profiles.where("n IS NULL").groupBy("lang").agg(
        *[F.percentile_approx(c, 0.5, 1000).alias(c) for c in shares])
    counts = profiles.where("n IS NOT NULL").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.col("n").desc(), "word")
    # The total of a language, with no word, ranks first.
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COMMON_WORDS + 1)
    references = {}
    for row in medians.collect():
        kinds = np.array(row[1:])
        references[row.lang] = {"kinds": kinds / kinds.sum(), "words": {}}
    totals = {}
    for row in top.orderBy("lang", "rank").collect():
        if row.word is None:
            totals[row.lang] = row.n
        elif row.lang in references:
            references[row.lang]["words"][bytes(row.word)] = row.n / totals[row.lang]
    return references


def word_distance(used: np.ndarray, usual: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Distance of common-word histograms, the last entry of which is the share of all other words.

    A sample of n words diverges from its own source by about 1 / (8 n ln 2) for
    each word told apart. That excuses which common words a short text uses,
    but not that it hardly uses any: their share is compared by itself as well.
    """
    noise = 1 / (8 * np.log(2) * np.maximum(1, n_words))
    shares = [np.stack([1 - x[..., -1], x[..., -1]], axis=-1) for x in (used, usual)]
    return np.maximum(js_distance(used, usual, (len(usual) - 1) * noise), js_distance(*shares, noise))


def measure(texts: list[str], langs: list[str | None], references: dict) -> pd.DataFrame:
    """The measures of each text and its distances from the reference of its language."""
    kinds = character_counts(texts)
    words = [t.encode().split() for t in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    hashes = np.fromiter(map(hash, chain.from_iterable(words)), np.int64, n_words.sum()).view(np.uint64)
    of_text = np.repeat(np.arange(len(texts)), n_words)
    found = pd.DataFrame({
        "n_words": n_words, "word_chars": kinds.sum(axis=1) - kinds[:, BLANK], "n_symbols": kinds[:, SYMBOL],
        "n_dup_lines": [repeated_lines(t) for t in texts],
        "n_repeat_words": repeated_words(hashes, of_text, len(texts))})
    shares = kinds / np.maximum(1, kinds.sum(axis=1, keepdims=True))
    distances, nearest = np.zeros((len(texts), 2)), np.full(len(texts), np.inf)
    known_langs = np.array([lang if lang and lang in references else "" for lang in langs], object)
    for lang, reference in references.items():
        asked = (known_langs == lang) | (known_langs == "")
        rows, of_asked = np.flatnonzero(asked), np.cumsum(asked) - 1
        if not len(rows):
            continue
        own = asked[of_text]
        common = reference["words"]
        known = np.array([hash(w) for w in common], np.int64).view(np.uint64)
        order = np.argsort(known)
        at = np.searchsorted(known, hashes[own], sorter=order).clip(max=len(common) - 1)
        which = np.where(known[order[at]] == hashes[own], order[at], len(common)) if len(common) else 0
        width = len(common) + 1
        used = np.bincount(of_asked[of_text[own]] * width + which, minlength=len(rows) * width).reshape(-1, width)
        used = used / np.maximum(1, n_words[rows])[:, None]
        usual = np.array([*common.values(), 1 - sum(common.values())])
        both = np.column_stack([js_distance(shares[rows], reference["kinds"]), word_distance(used, usual, n_words[rows])])
        apart = (both / [MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE]).max(axis=1)
        nearer = apart < nearest[rows]
        nearest[rows[nearer]], distances[rows[nearer]] = apart[nearer], both[nearer]
    found["character_distance"], found["word_distance"] = distances.T
    return found


def quality_measures(text: Column, lang: Column, references: dict) -> Column:
    """A struct of all measures, ``base_failed`` and ``kept`` for columns of texts and their languages.

    A null or empty text has no words, so it fails the base rules. Whole texts
    are measured, whatever their length.
    """
    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES) + ", character_distance double, "
                  "word_distance double, base_failed boolean, kept boolean")
    def measured(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        langs = iter(langs)
        parts = [measure(chunk, list(islice(langs, len(chunk))), references) for chunk in _chunks(texts)]
        found = pd.concat(parts, ignore_index=True) if parts else measure([], [], references)
        found["base_failed"] = ((found["n_words"] < MIN_WORDS)
                                | (found["n_repeat_words"] > MAX_REPEAT_SHARE * found["n_words"]))
        found["kept"] = (~found["base_failed"] & (found["character_distance"] <= MAX_CHARACTER_DISTANCE)
                         & (found["word_distance"] <= MAX_WORD_DISTANCE))
        return found

    return measured(text, lang.cast("string"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """One row per document with its measures and the verdict ``kept``.

    Repeated rows are judged alike, and an empty table gives no rows.
    """
    references = language_references(docs, text_col, lang_col)
    judged = docs.select(F.col(id_col), quality_measures(F.col(text_col), F.col(lang_col), references).alias("quality"))
    return judged.select(id_col, "quality.*")


def keep_good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that pass, with all their columns."""
    references = language_references(docs, text_col, lang_col)
    return docs.where(quality_measures(docs[text_col], docs[lang_col], references)["kept"])
