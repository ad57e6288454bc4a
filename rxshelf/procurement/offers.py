"""Comparisons of supplier offers by cost and lead time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxshelf.demand.totals import named_top_sellers
from rxshelf.operators.history import build_version_history
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.ordered import with_ranks
from rxshelf.operators.selection import last_per_key, pareto_frontier
from rxshelf.quality.feeds import filter_valid_quotes

OFFER_KEY = ["supplier_name", "medicine_id"]
OFFER_TERMS = ["lead_time_days", "unit_cost"]


def fastest_lead_time(suppliers: DataFrame) -> DataFrame:
    """Return the minimum `lead_time_days` per medicine."""
    return suppliers.groupBy("medicine_id").agg(
        F.min("lead_time_days").alias("lead_time_days")
    )


def lowest_cost(suppliers: DataFrame) -> DataFrame:
    """Return the minimum `unit_cost` per medicine."""
    return suppliers.groupBy("medicine_id").agg(F.min("unit_cost").alias("unit_cost"))


def supplier_cost_ranking(
    sales: DataFrame, medicines: DataFrame, suppliers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank the offers for each top-selling medicine by cost and, separately, by lead time."""
    offers = suppliers.join(named_top_sellers(sales, medicines, top_n), "medicine_id")
    ranked = with_ranks(
        offers, ["medicine_id"], cost_rank="unit_cost", speed_rank="lead_time_days"
    )
    return ranked.orderBy("medicine_id", "cost_rank", "supplier_id").select(
        "medicine_id",
        "name",
        "supplier_name",
        "unit_cost",
        "lead_time_days",
        "cost_rank",
        "speed_rank",
    )


def supplier_tradeoff_offers(suppliers: DataFrame) -> DataFrame:
    """Return the Pareto-optimal offers on cost and lead time, each compared with the cheapest."""
    min_costs = suppliers.groupBy("medicine_id", "lead_time_days").agg(
        F.min("unit_cost").alias("unit_cost")
    )
    medicine_window = Window.partitionBy("medicine_id")
    frontier = pareto_frontier(min_costs, ["medicine_id"], *OFFER_TERMS).withColumns(
        {
            "extra_cost": F.col("unit_cost") - F.min("unit_cost").over(medicine_window),
            "days_saved": F.max("lead_time_days").over(medicine_window)
            - F.col("lead_time_days"),
        }
    )
    offers = suppliers.select(
        "supplier_id", "medicine_id", "supplier_name", "unit_cost", "lead_time_days"
    )
    return lookup_join(offers, frontier, ["medicine_id", *OFFER_TERMS])


def offer_terms_history(offer_feed: DataFrame, medicines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of terms per supplier and medicine; `valid_to` is exclusive."""
    quotes = filter_valid_quotes(offer_feed, medicines).drop("batch_id")
    quotes = last_per_key(quotes, [*OFFER_KEY, "quoted_at"], ["message_id"])
    return build_version_history(quotes, OFFER_KEY, "quoted_at", OFFER_TERMS)
