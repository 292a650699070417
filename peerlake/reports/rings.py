"""Detect review rings: cycles of peers who approved one another's checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.facts import rename_id_to_check_id
from peerlake.operators.frames import union_by_name
from peerlake.operators.joins import find_skewed_keys, lookup, salted_lookup
from peerlake.schema import SUCCESS
from peerlake.sources.scratch import materialize, materialize_with_cleanup
from peerlake.sources.tables import Source, open_tables


def review_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find audit candidates: peers in a cycle of two or three who approved each other's checks.

    Returns each peer's number of `rings_of_two`, `rings_of_three` and distinct `partners` in them.
    Three peers count as one ring even if the cycle runs in both directions.
    """
    tables = open_tables(spark, source)

    def count_rings() -> DataFrame:
        approvals = lookup(
            tables.reviews.where(F.col("status") == SUCCESS),
            rename_id_to_check_id(tables.checks),
            "check_id",
        )
        edges = materialize(
            approvals.where("reviewer != peer")
            .groupBy(
                F.expr("least(reviewer, peer) AS a"),
                F.expr("greatest(reviewer, peer) AS b"),
            )
            .agg(
                F.expr("bool_or(reviewer < peer) AS ab"),
                F.expr("bool_or(reviewer > peer) AS ba"),
            )
        )
        two_cycles = edges.where("ab AND ba").selectExpr(
            "stack(2, a, b, b, a) AS (peer, partner)", "2 AS n"
        )
        three_cycles = _find_three_cycles(edges).selectExpr(
            "stack(6, a, b, a, c, b, a, b, c, c, a, c, b) AS (peer, partner)", "3 AS n"
        )
        return (
            union_by_name([two_cycles, three_cycles])
            .groupBy("peer")
            .agg(
                F.expr("count_if(n = 2) AS rings_of_two"),
                F.expr("count_if(n = 3) DIV 2 AS rings_of_three"),
                F.count_distinct("partner").alias("partners"),
            )
        )

    return materialize_with_cleanup(spark, count_rings)


def _find_three_cycles(edges: DataFrame) -> DataFrame:
    """Return each 3-cycle `a`, `b`, `c` once, from edges flagged `ab` (`a` approved `b`) and `ba`.

    Edges are oriented towards their higher-degree vertex, and each triangle is enumerated from its
    lowest-degree vertex. This avoids pairing up the neighbours of a hub that reviews everyone, and
    bounds every out-degree by the square root of twice the number of edges.
    """
    degrees = materialize(
        edges.select(F.explode(F.array("a", "b"))).groupBy("col").count()
    )
    with_degrees = edges
    for key in "ab":
        degree_df = degrees.toDF(key, f"{key}_degree")
        with_degrees = salted_lookup(
            with_degrees, degree_df, key, hot=find_skewed_keys(edges, key)
        )
    orient_expr = (
        "if(a_degree <= b_degree, (a, b, ab, ba), (b AS a, a AS b, ba AS ab, ab AS ba))"
    )
    oriented = materialize(
        with_degrees.selectExpr(f"{orient_expr} AS side").select("side.*")
    )
    wedges = oriented.join(oriented.toDF("a", "c", "ac", "ca"), "a").where(
        "ab AND ca OR ac AND ba"
    )
    triangles = lookup(wedges, oriented.toDF("b", "c", "bc", "cb"), ["b", "c"])
    return triangles.where("ab AND bc AND ca OR ac AND cb AND ba")
