"""Similarity search over medicines' monthly demand profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.amounts import sum_if
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.neighbours import nearest_neighbours
from rxshelf.operators.selection import top_n_per_group
from rxshelf.scratch import materialize


def build_monthly_demand_vectors(sales: DataFrame, min_sales: int) -> DataFrame:
    """Build an L2-normalized `vector` of units sold by month of year for each medicine.

    Only medicines with at least `min_sales` sales are included. Converting units to shares first
    gives medicines with proportional demand bitwise-identical vectors.
    """
    month = F.month("sale_date")
    units = F.col("quantity_sold")
    shares = [
        sum_if(month == month_number, units) / F.sum(units)
        for month_number in range(1, 13)
    ]
    sum_of_squares = F.aggregate(
        "shares", F.lit(0.0), lambda acc, share: acc + share * share
    )
    vector = F.transform("shares", lambda share: share / F.col("length"))
    return (
        sales.groupBy("medicine_id")
        .agg(F.count("*").alias("transactions"), F.array(*shares).alias("shares"))
        .where(F.col("transactions") >= min_sales)
        .withColumn("length", F.sqrt(sum_of_squares))
        .select("medicine_id", vector.alias("vector"))
    )


def similar_demand_neighbours(
    sales: DataFrame, k: int = 5, min_sales: int = 30, **search_options: int
) -> DataFrame:
    """Find each medicine's `k` nearest neighbours by monthly demand profile.

    Only medicines with at least `min_sales` sales are included. Identical vectors are deduplicated
    into one search point, and any `k + 1` of its medicines are enough to serve as candidates.
    `search_options` are passed to `nearest_neighbours`.
    """
    vectors = materialize(build_monthly_demand_vectors(sales, min_sales))
    points = materialize(
        top_n_per_group(vectors, ["vector"], ["medicine_id"], k + 1, "place")
        .groupBy("vector")
        .agg(
            F.min("medicine_id").alias("id"),
            F.collect_list("medicine_id").alias("members"),
        )
    )
    members = points.select("id", F.explode("members")).toDF(
        "neighbour", "neighbour_id"
    )
    neighbours = nearest_neighbours(points.drop("members"), k + 1, **search_options)
    medicine_points = lookup_join(vectors, points.drop("members"), "vector")
    candidates = lookup_join(
        medicine_points, lookup_join(neighbours, members, "neighbour"), "id"
    )
    non_self_matches = candidates.where(F.col("neighbour_id") != F.col("medicine_id"))
    sort_keys = [F.desc("similarity"), "neighbour_id"]
    ranked = top_n_per_group(
        non_self_matches, ["medicine_id"], sort_keys, k, "neighbour_rank"
    )
    return ranked.select("medicine_id", "neighbour_rank", "neighbour_id", "similarity")
