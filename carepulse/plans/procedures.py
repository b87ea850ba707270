"""Procedures that patients have in the same stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.session import checkpoint_root
from carepulse.sources.tables import tables_of


def procedure_combinations(spark: SparkSession, source, least_share: float = 0.001) -> DataFrame:
    """Sets of two and three procedure codes that at least ``least_share`` of all stays with procedures have together.

    Stays with the same codes are counted once with their number. The search goes level by level: only codes that are
    frequent by themselves are paired, and only frequent pairs that share a code are extended, so a stay with very many
    different procedures adds no more sets than its frequent pairs allow.
    """
    checkpoint_root(spark)
    t = tables_of(spark, source)
    recorded = t.procedures.select("admission_id", "procedure_code").join(t.procedure_codes.select("procedure_code"), "procedure_code", "left_semi").distinct()
    stays = recorded.groupBy("admission_id").agg(F.sort_array(F.collect_set("procedure_code")).alias("codes"))
    baskets = stays.groupBy("codes").agg(F.count("*").alias("stays")).withColumn("basket", F.monotonically_increasing_id()).checkpoint()
    total = baskets.agg(F.sum("stays")).first()[0] or 0

    def frequent(sets: DataFrame, *codes: str) -> DataFrame:
        return sets.groupBy(*codes).agg(F.sum("stays").alias("stays")).filter(F.col("stays") >= F.lit(least_share * total))

    def two_of(codes: str) -> F.Column:
        """Every two entries of a sorted array, in order."""
        pairs = F.transform(codes, lambda x, i: F.transform(F.slice(codes, i + 2, F.size(codes)), lambda y: F.struct(x.alias("b"), y.alias("c"))))
        return F.inline(F.flatten(pairs))

    singles = baskets.select("basket", "stays", F.explode("codes").alias("code"))
    shares = frequent(singles, "code").select("code", (F.col("stays") / total).alias("single_share")).checkpoint()
    kept = singles.join(shares, "code", "left_semi").groupBy("basket", "stays").agg(F.sort_array(F.collect_list("code")).alias("codes"))
    in_pairs = kept.select("basket", "stays", two_of("codes"))
    pairs = frequent(in_pairs, "b", "c").checkpoint()
    partners = (
        in_pairs.join(pairs.select("b", "c"), ["b", "c"], "left_semi")
        .groupBy("basket", "stays", F.col("b").alias("a")).agg(F.sort_array(F.collect_list("c")).alias("codes"))
    )
    in_threes = partners.select("stays", "a", two_of("codes")).join(pairs.select("b", "c"), ["b", "c"], "left_semi")
    sets = pairs.select(F.array("b", "c").alias("codes"), "stays").unionByName(
        frequent(in_threes, "a", "b", "c").select(F.array("a", "b", "c").alias("codes"), "stays")
    )
    by_chance = (
        sets.select("codes", "stays", F.explode("codes").alias("code")).join(shares, "code")
        .groupBy("codes", "stays").agg(F.product("single_share").alias("by_chance"))
    )
    share = F.col("stays") / total
    return by_chance.select(
        F.array_join("codes", " + ").alias("combination"), F.size("codes").alias("size"), "stays", share.alias("share"),
        (share / F.col("by_chance")).alias("lift"),
    )


PROCEDURE_COMBINATIONS_SQL = """
WITH p AS (SELECT DISTINCT admission_id, procedure_code AS code FROM procedures WHERE procedure_code IN (SELECT procedure_code FROM procedure_codes)),
n AS (SELECT count(DISTINCT admission_id) AS total FROM p),
one AS (SELECT code, count(*) / (SELECT total FROM n) AS share FROM p GROUP BY 1),
two AS (SELECT a.code AS a, b.code AS b, count(*) AS stays FROM p a JOIN p b ON a.admission_id = b.admission_id AND a.code < b.code GROUP BY 1, 2),
three AS (SELECT a.code AS a, b.code AS b, c.code AS c, count(*) AS stays FROM p a JOIN p b ON a.admission_id = b.admission_id AND a.code < b.code
          JOIN p c ON c.admission_id = b.admission_id AND b.code < c.code GROUP BY 1, 2, 3)
SELECT a || ' + ' || b AS combination, 2 AS size, stays, stays / total AS share, stays / total / (x.share * y.share) AS lift
FROM two, n, one x, one y WHERE x.code = a AND y.code = b AND stays * 1000 >= total
UNION ALL
SELECT a || ' + ' || b || ' + ' || c, 3, stays, stays / total, stays / total / (x.share * y.share * z.share)
FROM three, n, one x, one y, one z WHERE x.code = a AND y.code = b AND z.code = c AND stays * 1000 >= total"""
