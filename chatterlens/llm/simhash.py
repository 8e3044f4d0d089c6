"""Near-duplicate documents by SimHash fingerprints.

Each of the 64 bits of a fingerprint is the majority of that bit over the
hashes of a document's word shingles. Fingerprints that differ in few bits are
linked, and linked documents form components.

To find the links for two bits, a fingerprint is cut into only two halves. Of
two linked fingerprints, one half then differs in one bit at most. So every
half is indexed once for each of its bits with that bit blanked, and equal
index entries are compared in full. An entry that many fingerprints share is
not compared pair by pair: its members are indexed by every value at one bit's
distance. Two fingerprints share such a value exactly if they differ in two
bits at most, and no value has more than 65 of them.

Every side of a join here grows with the documents. The joins are hinted to
shuffle, because a broadcast would build such a side in the driver first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.components import connected_components
from chatterlens.session import new_work_dir, ship_package

SEED = 42
MAX_BITS = 2
# Entries with more fingerprints than this go by shared neighbours.
PAIRED_UP_TO = 32
COUNTED_SHINGLES = 1 << 18


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])
    digest, ones, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(words) - size + 1
    spans = zip(starts[:n].tolist(), (ends[size - 1:] - 1).tolist())
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), ">u8", n)
    for i in range(0, n, COUNTED_SHINGLES):
        bits = np.unpackbits(hashes[i:i + COUNTED_SHINGLES].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprints of a text column as long; a null text has no words."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], texts.index, "int64")

    return of_texts(text)


def _half_entries(prints: DataFrame) -> DataFrame:
    """64 index entries per fingerprint: one for each half with each of its bits blanked.

    An entry is one number: the blanked bit's place in the fingerprint, then
    the rest of that bit's half.
    """
    return prints.select("fingerprint", F.explode(F.expr("""
        transform(sequence(0L, 63L), b -> shiftleft(b, 32)
            | shiftrightunsigned(fingerprint, int(b div 32 * 32)) & 4294967295L & ~shiftleft(1L, int(b % 32)))
        """)).alias("entry"))


def links(prints: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) that join exactly the fingerprints at two bits or less.

    ``prints`` has distinct values in ``fingerprint``. Not every linked pair
    gets a row, but every pair is joined through links.
    """
    entries = _half_entries(prints)
    sizes = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = entries.join(sizes.hint("merge"), "entry")
    few = shared.where(F.col("members") <= PAIRED_UP_TO).select("entry", "fingerprint")
    other = few.select("entry", F.col("fingerprint").alias("dst"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("dst"))) <= MAX_BITS
    pairs = few.join(other.hint("merge"), (few["entry"] == other["entry"]) & (F.col("fingerprint") < F.col("dst")) & near)
    pairs = pairs.select(F.col("fingerprint").alias("src"), "dst").distinct()
    many = shared.where(F.col("members") > PAIRED_UP_TO).select("fingerprint").distinct()
    around = F.explode(F.expr("""
        array(fingerprint) || transform(sequence(0, 63), b -> fingerprint ^ shiftleft(1L, b))"""))
    values = many.select("fingerprint", around.alias("value"))
    stars = values.groupBy("value").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    stars = stars.select(F.array_min("all").alias("src"), F.explode("all").alias("dst")).where("src <> dst")
    return pairs.unionByName(stars.distinct())


def _grouped(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``id`` and ``fingerprint`` of each row, and for each distinct fingerprint its ``component``.

    With it come the smallest id of the fingerprint and of the whole component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "fingerprints")
    docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint")) \
        .write.parquet(f"{folder}/documents")
    marked = spark.read.parquet(f"{folder}/documents")
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    prints.write.parquet(f"{folder}/distinct")
    prints = spark.read.parquet(f"{folder}/distinct")
    groups = connected_components(links(prints.select("fingerprint")), f"{folder}/components")
    named = prints.join(groups.hint("merge"), prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named.join(names.hint("merge"), "component").write.parquet(f"{folder}/named")
    return marked, spark.read.parquet(f"{folder}/named")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is named after its smallest id. Documents without words have
    fingerprint zero and link like any other. Repeated rows give repeated
    results; a row without an id joins components but never names one with
    other members. An empty table gives no rows.
    """
    marked, named = _grouped(docs, shingle_words, id_col, text_col)
    return marked.join(named.hint("merge"), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One document of each component, that with the smallest id.

    Rows without an id come last. Different texts that share an id are
    documents of their own.
    """
    marked, named = _grouped(docs, shingle_words, id_col, text_col)
    copies = marked.join(named.hint("merge"), "fingerprint").where("id <> component_id").select(
        F.col("id").alias(id_col))
    unclear = marked.groupBy("id").count().where("count > 1 OR id IS NULL").select(F.col("id").alias(id_col))
    if unclear.isEmpty():
        return docs.join(copies.hint("shuffle_hash"), id_col, "left_anti").select(*docs.columns)
    clear = docs.where(F.col(id_col).isNotNull()).join(
        copies.union(unclear).hint("shuffle_hash"), id_col, "left_anti")
    # An id that doesn't name one row is told apart by the fingerprint.
    several = docs.join(unclear.hint("shuffle_hash"), id_col, "left_semi").select(*docs.columns).union(
        docs.where(F.col(id_col).isNull()))
    several = several.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"),
                             fingerprints(F.col(text_col), shingle_words).alias("fingerprint"))
    first = named.where(F.col("first_id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(
        F.min("fingerprint").alias("kept"), F.min("component_id").alias("component_id"))
    once = several.dropDuplicates(["id", "fingerprint"]).join(
        first.hint("shuffle_hash"),
        (F.col("fingerprint") == F.col("kept")) & F.col("id").eqNullSafe(F.col("component_id")), "left_semi")
    return clear.select(*docs.columns).union(once.select("row.*"))
