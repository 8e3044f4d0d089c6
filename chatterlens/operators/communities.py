"""Which communities share commenters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def community_overlap(memberships: DataFrame) -> DataFrame:
    """Pairs of communities with authors in common, and how alike their authors are.

    ``memberships`` has ``author`` and ``community``; repeated rows change
    nothing. Authors active in the same communities are counted together, so
    pairs are made once per set of communities and not per author. A pair is only made if it is in the result.
    """
    pairs = memberships.where("author IS NOT NULL AND community IS NOT NULL").select("author", "community").distinct()
    sets = (pairs.groupBy("author").agg(F.array_sort(F.collect_set("community")).alias("communities"))
            .groupBy("communities").agg(F.count(F.lit(1)).alias("authors")))
    sizes = (sets.select(F.explode("communities").alias("community"), "authors")
             .groupBy("community").agg(F.sum("authors").alias("authors")))
    firsts = sets.select("authors", "communities", F.posexplode("communities").alias("i", "community_a"))
    rest = F.slice("communities", F.col("i") + 2, F.size("communities"))
    shared = (firsts.select("authors", "community_a", F.explode(rest).alias("community_b"))
              .groupBy("community_a", "community_b").agg(F.sum("authors").alias("shared_authors")))
    for side in ("a", "b"):
        own = sizes.select(F.col("community").alias(f"community_{side}"), F.col("authors").alias(f"authors_{side}"))
        shared = shared.join(own, f"community_{side}")
    either = F.col("authors_a") + F.col("authors_b") - F.col("shared_authors")
    return shared.select("community_a", "community_b", "shared_authors", "authors_a", "authors_b",
                         (F.col("shared_authors") / either).alias("similarity"))
