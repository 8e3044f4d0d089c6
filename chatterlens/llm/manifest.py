"""A hash tree over a dataset, with a proof for every row.

Every row has a digest. The digests of one group, in order of their ids, are the
leaves of a tree in which each run of 16 nodes has one parent; the roots of all
groups are the leaves of one more tree. Whoever trusts the root of that tree can
check a single row with the digests beside its path.

Rows of a group are kept in aligned blocks of 256 leaves. A block holds each of
its levels as one string of hex digests, in which parents and siblings are
substrings of fixed width. The tops of the blocks are the leaves of the next round.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.session import new_work_dir

DIGEST = 64  # hex digits
RUN = 16  # children of one parent
BLOCK = RUN * RUN

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of values, each led by its length in bytes so that none runs into the next; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the lowest level up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, id_col: str = "doc_id", group_col: str = "source",
             also: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the digest of ``columns``, ``subroot`` the root of the row's group,
    and ``proof`` an array with the digests to the ``left`` and ``right`` of the path at each
    level, lowest first. ``also`` names further values to return for each row.

    Groups are ordered by their name's bytes, null first; a null id comes
    first in its group. Rows with equal ids are ordered by their digests, so repeated rows are
    leaves of their own and the tree does not depend on the order of the rows. A single leaf
    is its own root and its proof is empty. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "manifest")
    row = F.struct(F.col(id_col).alias("id"), *[c.alias(f"also_{name}") for name, c in (also or {}).items()])
    leaves = docs.select(F.col(group_col).alias("tree"), row_digest([F.col(c) for c in columns]).alias("digest"),
                         row.alias("row"))
    # The texts are read once; what follows works on digests.
    leaves.write.parquet(f"{folder}/leaves")
    leaves = _placed(spark.read.parquet(f"{folder}/leaves"), [F.col("row.id"), F.col("digest")], f"{folder}/placed")

    def joined(subroots: DataFrame) -> DataFrame:
        nodes = subroots.select(F.lit(0).alias("tree"), "digest", F.struct(F.col("tree").alias("name")).alias("row"))
        nodes = _placed(nodes, [F.col("row.name").asc_nulls_first()], f"{folder}/roots-placed")
        whole = _proven(nodes, f"{folder}/roots", lambda top: top.select("tree", F.col("digest").alias("root"),
                                                                        F.lit(None).cast("string").alias("subroot"),
                                                                        _no_proof().alias("proof")))
        return whole.select(F.col("row.name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")

    found = _proven(leaves, f"{folder}/level", joined)
    return found.select(F.col("row.id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof",
                        *[F.col(f"row.also_{name}").alias(name) for name in also or {}])


def _no_proof() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def _placed(nodes: DataFrame, order: Sequence[Column], folder: str) -> DataFrame:
    """``nodes`` with their ``place`` in their tree (from 0) and the ``size`` of that tree.

    The rows are sorted over all tasks, so a tree may span many of them; the
    rows of a tree in earlier partitions are counted in a table with one row
    per partition and tree.
    """
    spark = nodes.sparkSession
    (nodes.orderBy(F.col("tree").asc_nulls_first(), *order)
     .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line"))
     .write.parquet(folder))
    rows = spark.read.parquet(folder)
    parts = rows.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(F.col("tree").alias("of"), F.col("part").alias("in"), "first",
                         F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size"))
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))
    return rows.join(parts, same).select("tree", "digest", "row", "size",
                                         (F.col("before") + F.col("line") - F.col("first")).alias("place"))


def _proven(nodes: DataFrame, folder: str, finish: Callable[[DataFrame], DataFrame], level: int = 0) -> DataFrame:
    """``nodes`` with ``subroot``, ``root`` and ``proof``.

    ``finish`` gets the root of every tree and returns these three columns per
    tree, which the levels below then extend.
    """
    spark = nodes.sparkSession
    blocks = (nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"))
              .agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes")))
    # As bytes, in which a substring is found without counting characters.
    blocks = blocks.withColumn("level0", F.array_join("nodes.digest", "").cast("binary"))
    runs = F.sequence(F.lit(0), F.expr(f"cast((size(nodes) - 1) div {RUN} as int)"))
    blocks = blocks.withColumn("level1", F.array_join(F.transform(
        runs, lambda r: F.sha2(_digests(F.col("level0"), r * RUN, F.lit(RUN)), 256)), "").cast("binary"))
    top = (F.when(F.col("size") == 1, F.col("level0").cast("string"))
           .when(F.col("size") <= RUN, F.col("level1").cast("string")).otherwise(F.sha2("level1", 256)))
    blocks.withColumn("top", top).write.parquet(f"{folder}{level}")
    blocks = spark.read.parquet(f"{folder}{level}")

    largest = blocks.agg(F.max("size")).first()[0] or 0
    if largest > BLOCK:
        parents = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                                F.col("top").alias("digest"), F.struct(F.col("block")).alias("row"))
        above = _proven(parents, folder, finish, level + 1)
        above = above.select(F.col("tree").alias("of"), F.col("row.block").alias("at"), "subroot", "root",
                             F.col("proof").alias("upper"))
        same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))
    else:
        above = finish(blocks.select("tree", F.col("top").alias("digest")))
        above = above.select(F.col("tree").alias("of"), "subroot", "root", F.col("proof").alias("upper"))
        same = F.col("tree").eqNullSafe(F.col("of"))

    each = blocks.join(above, same).select("*", F.posexplode("nodes").alias("i", "node"))
    run = F.expr(f"i div {RUN}").cast("int")
    beside = F.array(_siblings(F.col("level0"), F.col("i"), run * RUN), _siblings(F.col("level1"), run, F.lit(0)))
    own = F.slice(beside, 1, F.when(F.col("size") == 1, 0).when(F.col("size") <= RUN, 1).otherwise(2))
    return each.select("tree", "node.digest", "node.row", "subroot", "root", F.concat(own, "upper").alias("proof"))


def _digests(level: Column, first: Column, count: Column) -> Column:
    return level.substr(first * DIGEST + 1, count * DIGEST)


def _siblings(level: Column, place: Column, first: Column) -> Column:
    """The digests left and right of ``place`` in the run that starts at ``first``."""
    return F.struct(_digests(level, first, place - first).cast("string").alias("left"),
                    _digests(level, place + 1, first + RUN - 1 - place).cast("string").alias("right"))
