"""Articles that often stand on the same document.

Sets grow level by level: a pair is counted only if both articles are frequent,
a set of three only if its three pairs are.  With a support of one document in
``one_in``, at most ``one_in`` times the average document's articles can be
frequent, so both lists stay short however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpstar.functions import code_key
from erpstar.operators.facts import HEADER_KEY, maybe_broadcast

MOST_ROWS = 2_000_000


def document_articles(lines: DataFrame) -> DataFrame:
    """``document`` and ``article_key``, once for each article of a document.

    A document is named by its keys in one spelling, so ``lines``, often a
    large join, are read once.
    """
    tipodoc, esanno, numerodoc = [code_key(c) for c in HEADER_KEY]
    document = F.concat(tipodoc, F.lit("\x1f"), esanno, F.lit("\x1f"), numerodoc)
    return (lines.select(document.alias("document"), "article_key")
            .where("document is not null and article_key is not null").distinct())


def articles_bought_together(items: DataFrame, dim_article: DataFrame, one_in: int = 200) -> DataFrame:
    """Sets of two or three articles on at least one document in ``one_in``,
    with the exact number of these documents and the lift.

    ``items`` comes from :func:`document_articles`; it is read several times
    and should be a written table.
    """
    total = items.select("document").distinct().count()
    frequent = lambda sets: sets.where(F.col("documents") * one_in >= total)
    single = frequent(items.groupBy("article_key").agg(F.count(F.lit(1)).alias("documents")))
    kept = items.join(maybe_broadcast(single.select("article_key"), MOST_ROWS), "article_key", "left_semi")
    # Frequent articles of each document; their number is bounded, whatever the document's size.
    baskets = kept.groupBy("document").agg(F.array_sort(F.collect_list("article_key")).alias("_all")).where(F.size("_all") > 1)
    firsts = baskets.select("_all", F.posexplode("_all").alias("_at", "a"))
    rest = firsts.select("a", F.slice("_all", F.col("_at") + 2, F.size("_all")).alias("_rest"))
    pairs = frequent(rest.select("a", F.explode("_rest").alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents")))
    by_a, by_b = pairs.select("a", "b"), pairs.select("a", F.col("b").alias("c"))
    closing = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"))
    triples = by_a.join(by_b, "a").where("b < c").join(closing, ["b", "c"], "left_semi")
    thirds = maybe_broadcast(triples.groupBy("a", "b").agg(F.collect_list("c").alias("_thirds")), MOST_ROWS)
    threes = frequent(rest.withColumn("b", F.explode("_rest")).join(thirds, ["a", "b"])
                      .select("a", "b", F.explode(F.array_intersect("_rest", "_thirds")).alias("c"))
                      .groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("documents")))
    sets = pairs.select(F.array("a", "b").alias("_set"), "documents").union(threes.select(F.array("a", "b", "c"), "documents"))
    shares = single.join(dim_article.select("article_key", "codicearti"), "article_key").select(
        "article_key", "codicearti", (F.col("documents") / total).alias("_share"))
    named = sets.withColumn("article_key", F.explode("_set")).join(maybe_broadcast(shares, MOST_ROWS), "article_key")
    return named.groupBy("_set", "documents").agg(
        F.array_sort(F.collect_list("codicearti")).alias("articles"),
        F.aggregate(F.array_sort(F.collect_list("_share")), F.lit(1.0), lambda a, b: a * b).alias("_chance")).select(
        "articles", "documents", (F.col("documents") / total / F.col("_chance")).alias("lift"))
