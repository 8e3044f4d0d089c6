"""Language identification by naive Bayes over hashed character n-grams.

Each language has one log-probability per hash bucket. The table is small and
of fixed width, so it is broadcast; a batch of texts is scored by looking up
all its n-grams at once and summing them per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.session import ship_package

BUCKETS = 1 << 16
LENGTHS = (1, 2, 3)
SMOOTHING = 0.5
# About this many labelled documents of each language are learned from.
ROWS_PER_LANGUAGE = 2000
CHUNK_CHARS = 2_000_000
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """The lower-case code point of each letter; other code points are 0."""
    if not hasattr(_letters, "table"):
        table = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                low = char.lower()
                table[code] = ord(low) if len(low) == 1 else code
        _letters.table = table
    return _letters.table


def hashed_ngrams(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each chunk of texts: its first text, all buckets, and each n-gram's text in the chunk.

    N-grams hold letters and single gaps between words; a gap stands at both
    ends of each text. Texts without letters have no n-grams.
    """
    begin = 0
    while begin < len(texts):
        end, chars = begin, 0
        while end < len(texts) and (end == begin or chars < CHUNK_CHARS):
            chars += len(texts[end]) + 1
            end += 1
        joined = " " + " ".join(texts[begin:end]) + " "
        codes = _letters()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        of_text = np.repeat(np.arange(end - begin), [len(t) + 1 for t in texts[begin:end]])
        of_text = np.append(of_text, end - begin - 1)[:len(codes)]
        kept = (codes > 0) | np.append(True, codes[:-1] > 0)
        codes, of_text = codes[kept], of_text[kept]
        found, owners = [], []
        mixed = np.zeros(len(codes), np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            mixed = (mixed[:len(codes) - n + 1] * np.uint32(0x01000193)) ^ codes[n - 1:]
            if n in LENGTHS:
                spread = (mixed + np.uint32(n)) * np.uint32(0x9E3779B1)
                middle = codes[(n - 1) // 2:][:len(mixed)] > 0
                found.append((spread >> np.uint32(16))[middle])
                owners.append(of_text[(n - 1) // 2:][:len(mixed)][middle])
        yield begin, found, owners
        begin = end


class LanguageModel:
    def __init__(self, languages: list[str], log_probabilities: np.ndarray):
        """``log_probabilities`` has a row for each language and a column for each bucket."""
        self.languages, self.table = languages, log_probabilities

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        sums = np.zeros((len(self.languages), len(texts)))
        grams = np.zeros(len(texts), np.int64)
        for begin, found, owners in hashed_ngrams(texts):
            for buckets, of_text in zip(found, owners):
                n = int(of_text[-1]) + 1 if len(of_text) else 0
                grams[begin:begin + n] += np.bincount(of_text, minlength=n)
                for row, table in zip(sums, self.table):
                    row[begin:begin + n] += np.bincount(of_text, table[buckets], n)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = sums.argmax(axis=0)
        posterior = 1 / np.exp(np.maximum(sums - sums.max(axis=0), -700)).sum(axis=0)
        names = [self.languages[b] if g else UNKNOWN for b, g in zip(best, grams)]
        return names, np.where(grams > 0, posterior, 0.0)


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                         rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learns from about ``rows_per_language`` documents of each language, picked by a hash of the id.

    Rows without text or language are not used. Every language has the same
    prior, so a rare one is not at a disadvantage.
    """
    ship_package(docs.sparkSession)
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, rows_per_language / n)])
    position = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) / 1_000_003
    chosen = usable.where(position < share[F.col(lang_col)]).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                counts = np.zeros(BUCKETS, np.int64)
                for _, found, _ in hashed_ngrams(rows["text"].tolist()):
                    for buckets in found:
                        counts += np.bincount(buckets, minlength=BUCKETS)
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})

    counts = chosen.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n"))
    languages = sorted(sizes)
    table = np.full((len(languages), BUCKETS), SMOOTHING)
    row_of = {lang: i for i, lang in enumerate(languages)}
    for lang, bucket, n in counts.toLocalIterator():
        table[row_of[lang], bucket] += n
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def identify_languages(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """``id_col``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    Only rows for which ``held_out`` is false are learned from. A text that is
    null or has no letter is ``und`` with score 0. Whole texts are scored;
    ties go to the first language in alphabetical order.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        train_language_model(docs.where(~held_out), text_col, lang_col, id_col))

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.value.predict([t or "" for t in texts])
        return pd.DataFrame({"lang_pred": names, "score": scores})

    found = docs.select(F.col(id_col), held_out.alias("held_out"), predicted(F.col(text_col)).alias("found"))
    return found.select(id_col, "held_out", "found.*")
