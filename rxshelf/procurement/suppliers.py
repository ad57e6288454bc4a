"""Supplier evaluation across the whole catalog. Supplier names are matched exactly."""

from collections.abc import Iterator
from datetime import datetime
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.demand.totals import units_sold
from rxshelf.functions.amounts import zero_if_null, sum_if
from rxshelf.functions.money import Money
from rxshelf.operators.joins import broadcast_if_fits, lookup_join, measure_bytes
from rxshelf.operators.ordered import compute_medians
from rxshelf.operators.selection import top_two_per_key, sum_by
from rxshelf.procurement.reorder import count_low_stock_rows
from rxshelf.scratch import materialize


def supplier_scorecard(suppliers: DataFrame, medicines: DataFrame) -> DataFrame:
    """Summarize each supplier's coverage, cheapest/fastest/sole-source counts and typical terms."""
    pair_stats = materialize(
        suppliers.groupBy("supplier_name", "medicine_id").agg(
            F.count("*").alias("offers"),
            F.sum("unit_cost").alias("cost_total"),
            F.min("unit_cost").alias("cost"),
            F.min("lead_time_days").alias("lead_time"),
        )
    )
    medicine_stats = (
        pair_stats.groupBy("medicine_id")
        .agg(
            F.count("*").alias("rivals"),
            F.min("cost").alias("best_cost"),
            F.min("lead_time").alias("best_lead_time"),
        )
        .join(medicines.where(F.col("price_inr") > 0), "medicine_id", "left")
    )
    cost_share_sum = F.sum(F.col("cost_total") / F.col("price_inr"))
    priced_offer_count = F.sum(F.when(F.col("price_inr").isNotNull(), F.col("offers")))
    scores = (
        lookup_join(pair_stats, medicine_stats, "medicine_id")
        .groupBy("supplier_name")
        .agg(
            F.sum("offers").alias("offers"),
            F.count("*").alias("medicines_offered"),
            F.count_if(F.col("cost") == F.col("best_cost")).alias("cheapest_for"),
            F.count_if(F.col("lead_time") == F.col("best_lead_time")).alias(
                "fastest_for"
            ),
            F.count_if(F.col("rivals") == 1).alias("sole_source_for"),
            (cost_share_sum / priced_offer_count).alias("mean_cost_share"),
        )
    )
    median_lead_times = compute_medians(suppliers, ["supplier_name"], "lead_time_days")
    return scores.join(median_lead_times, "supplier_name").select(
        *scores.columns[:-1],
        F.col("median").alias("median_lead_days"),
        "mean_cost_share",
    )


def sourcing_gaps(
    sales: DataFrame,
    medicines: DataFrame,
    suppliers: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    days: int = clock.RECENT_DAYS,
) -> DataFrame:
    """Find active, recently sold medicines that have at most one supplier."""
    recent_demand = units_sold(
        sales.where(F.col("sale_date") >= clock.days_ago(as_of, days))
    )
    supplier_name_bounds = suppliers.groupBy("medicine_id").agg(
        F.min("supplier_name").alias("supplier_name"),
        F.max("supplier_name").alias("last_name"),
    )
    gap_type = F.when(F.col("supplier_name").isNull(), "no_supplier").otherwise(
        "single_supplier"
    )
    return (
        recent_demand.join(supplier_name_bounds, "medicine_id", "left")
        .where(F.col("supplier_name").eqNullSafe(F.col("last_name")))
        .join(medicines.where(~F.col("is_discontinued")), "medicine_id")
        .join(count_low_stock_rows(inventory), "medicine_id", "left")
        .select(
            "medicine_id",
            "name",
            gap_type.alias("gap"),
            "supplier_name",
            F.col("quantity_sold").alias(f"units_{days}d"),
            zero_if_null("low_rows").alias("low_rows"),
        )
    )


def supplier_loss_impact(suppliers: DataFrame, sales: DataFrame) -> DataFrame:
    """Estimate the impact of losing each supplier, assuming each medicine uses its cheapest one.

    Units sold move to the next cheapest supplier at an additional `extra_cost_inr`, or count as
    `stranded_units` if there is no alternative. Cost ties are broken by ascending supplier name.
    Suppliers that are not the cheapest for any sold medicine are omitted.
    """
    min_cost = Money.of(F.min("unit_cost")).as_column().alias("cost")
    supplier_costs = suppliers.groupBy("medicine_id", "supplier_name").agg(min_cost)
    cheapest_two = top_two_per_key(
        supplier_costs, ["medicine_id"], ["cost", "supplier_name"]
    )
    units = F.col("quantity_sold")
    is_sole_source = F.isnull("runner_up")
    best_cost = Money.held_in("best.cost")
    runner_up_cost = Money.held_in("runner_up.cost")
    return (
        cheapest_two.join(units_sold(sales), "medicine_id")
        .groupBy("best.supplier_name")
        .agg(
            F.count("*").alias("medicines_supplied"),
            (best_cost * units).total().rupees().alias("spend_inr"),
            ((runner_up_cost - best_cost) * units)
            .total()
            .rupees()
            .alias("extra_cost_inr"),
            F.count_if(is_sole_source).alias("stranded_medicines"),
            sum_if(is_sole_source, units).alias("stranded_units"),
        )
    )


def supplier_shortlist(
    suppliers: DataFrame,
    sales: DataFrame,
    max_suppliers: int = 10,
    contenders: int = 50,
) -> DataFrame:
    """Select suppliers by greedy maximum coverage: each pick adds the most uncovered demand.

    `contenders` sets the number of candidates compared per pass and does not affect the result.
    """
    demand = materialize(units_sold(sales))
    total_units = demand.agg(F.sum("quantity_sold")).first()[0]
    offers = suppliers.select("supplier_name", "medicine_id").distinct()
    weighted_offers = lookup_join(offers, demand, "medicine_id").select(
        *offers.columns,
        F.lit(1).alias("medicines"),
        F.col("quantity_sold").alias("units"),
    )
    selected = list(
        islice(_greedy_picks(materialize(weighted_offers), contenders), max_suppliers)
    )
    cumulative_units = accumulate(row.units for row in selected)
    shortlist = {
        "pick_no": pa.array(range(1, len(selected) + 1), pa.int64()),
        "supplier_name": pa.array([row.supplier_name for row in selected], pa.string()),
        "added_medicines": pa.array([row.medicines for row in selected], pa.int64()),
        "added_units": pa.array([row.units for row in selected], pa.int64()),
        "covered_share": pa.array(
            [units / total_units for units in cumulative_units], pa.float64()
        ),
    }
    return suppliers.sparkSession.createDataFrame(pa.table(shortlist))


def _greedy_picks(offers: DataFrame, contenders: int) -> Iterator[Row]:
    """Yield suppliers in greedy order, with their marginal gain in `medicines` and `units`.

    Each pass scans all offers for the top candidates and aggregates the uncovered medicines to
    one row per combination of candidates. Selection continues on that small table while the best
    gain exceeds that of the best excluded supplier, a valid upper bound because marginal gains
    never increase. Otherwise, a new pass starts.
    """
    selected_names: list[str] = []
    while True:
        covered_ids = offers.where(F.col("supplier_name").isin(selected_names)).select(
            "medicine_id"
        )
        remaining_offers = lookup_join(offers, covered_ids, "medicine_id", "left_anti")
        top_suppliers = _rank_by_marginal_gain(remaining_offers).take(contenders + 1)
        if not top_suppliers:
            return
        best = top_suppliers[0]
        max_excluded_gain = (
            top_suppliers[contenders].units if len(top_suppliers) > contenders else 0
        )
        candidate_names = [row.supplier_name for row in top_suppliers[:contenders]]
        combinations = materialize(
            remaining_offers.where(F.col("supplier_name").isin(candidate_names))
            .groupBy("medicine_id", "units")
            .agg(F.sort_array(F.collect_list("supplier_name")).alias("names"))
            .groupBy("names")
            .agg(F.count("*").alias("medicines"), F.sum("units").alias("units"))
        )
        while best is not None:
            selected_names.append(best.supplier_name)
            yield best
            uncovered = combinations.where(
                ~F.arrays_overlap("names", F.lit(selected_names))
            )
            gains = _rank_by_marginal_gain(
                uncovered.withColumn("supplier_name", F.explode("names"))
            )
            best = gains.where(F.col("units") > max_excluded_gain).first()


def _rank_by_marginal_gain(offers: DataFrame) -> DataFrame:
    gains = sum_by(
        offers.select("supplier_name", "medicines", "units"), "supplier_name"
    )
    return gains.orderBy(F.desc("units"), "supplier_name")


def supplier_cost_index(suppliers: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Compute a like-for-like cost index per supplier; above 1 is more expensive than competitors.

    Log costs are decomposed into medicine and supplier fixed effects by alternating means. Only
    medicines offered at a positive cost by at least two suppliers are used, since the others
    cannot separate the two effects.
    """
    pair_stats = (
        suppliers.where(F.col("unit_cost") > 0)
        .groupBy("supplier_name", "medicine_id")
        .agg(F.count("*").alias("offers"), F.avg(F.log("unit_cost")).alias("log_cost"))
    )
    multi_sourced = pair_stats.groupBy("medicine_id").count().where(F.col("count") >= 2)
    pair_stats = materialize(
        lookup_join(pair_stats, multi_sourced, "medicine_id", "left_semi")
    )

    def weighted_mean_residual(effect_col: str) -> Column:
        return F.sum((F.col("log_cost") - F.col(effect_col)) * F.col("offers")) / F.sum(
            "offers"
        )

    offers_compared = F.sum("offers").alias("offers_compared")
    supplier_effects = pair_stats.groupBy("supplier_name").agg(
        offers_compared, F.lit(0.0).alias("effect")
    )
    supplier_bytes = measure_bytes(supplier_effects)
    medicine_bytes = measure_bytes(multi_sourced)
    for _ in range(num_iterations):
        medicine_effects = (
            lookup_join(
                pair_stats,
                broadcast_if_fits(supplier_effects, supplier_bytes),
                "supplier_name",
            )
            .groupBy("medicine_id")
            .agg(weighted_mean_residual("effect").alias("level"))
        )
        supplier_effects = materialize(
            lookup_join(
                pair_stats,
                broadcast_if_fits(medicine_effects, medicine_bytes),
                "medicine_id",
            )
            .groupBy("supplier_name")
            .agg(offers_compared, weighted_mean_residual("level").alias("effect"))
        )
    return supplier_effects.select(
        "supplier_name", "offers_compared", F.exp("effect").alias("cost_index")
    )
