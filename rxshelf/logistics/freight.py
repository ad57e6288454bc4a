"""Freight routing between warehouses and transfer-or-buy decisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxshelf.functions.money import Money, value_of
from rxshelf.operators.joins import materialize_and_broadcast_if_small
from rxshelf.operators.selection import first_per_key, pareto_frontier
from rxshelf.scratch import materialize

ROUTE_KEYS = ["from_warehouse", "to_warehouse"]


def freight_routes(rates: DataFrame, max_legs: int = 2) -> DataFrame:
    """Return each route's Pareto-optimal shipping paths by freight cost and transit time.

    A path has up to `max_legs` legs, whose days and freight are summed, so a route without a direct
    rate may still be served through another warehouse. `rate_ids` is a comma-separated list of the
    legs' rates. Ties are broken by fewer `legs`, then by smaller ids. Rates from a warehouse to
    itself are ignored.

    Rates are first reduced map-side to one per route and transit time. Legs are joined only after
    that, so the join size depends on the number of warehouses rather than the number of rates.
    """
    if max_legs < 1:
        raise ValueError("a route has at least one leg")
    single_legs = rates.select(
        *ROUTE_KEYS,
        "transit_days",
        Money.of("freight_per_unit").as_double().alias("freight_per_unit"),
        F.lit(1).cast("long").alias("legs"),
        F.array("rate_id").alias("rate_ids"),
    )
    paths = direct_paths = materialize(_get_pareto_optimal_paths(single_legs))
    next_legs = direct_paths.select("from_warehouse", F.struct("*")).toDF(
        "to_warehouse", "leg"
    )
    freight = Money.of("freight_per_unit") + Money.of("leg.freight_per_unit")
    for _ in range(max_legs - 1):
        extended_paths = paths.join(next_legs, "to_warehouse").select(
            "from_warehouse",
            "leg.to_warehouse",
            F.col("transit_days") + F.col("leg.transit_days"),
            freight.as_double(),
            F.col("legs") + 1,
            F.concat("rate_ids", "leg.rate_ids"),
        )
        paths = _get_pareto_optimal_paths(direct_paths.union(extended_paths))
    return paths.withColumn(
        "rate_ids", F.array_join(F.col("rate_ids").cast("array<string>"), ",")
    )


def transfer_or_buy(
    transfers: DataFrame, routes: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compare the cost of each transfer from `stock_transfers` with buying the units instead.

    Purchases use the medicine's fastest offer, with ties broken by cost. A transfer uses the
    cheapest `freight_routes` path that arrives no later, or the cheapest overall if there is no
    offer. `decision` is `unreachable` if there is neither a path nor an offer, `transfer` if freight
    per unit is below the offer's unit cost or there is no offer, and `buy` otherwise.
    """
    fastest_offers = first_per_key(
        suppliers.drop("supplier_name"),
        ["medicine_id"],
        ["lead_time_days", "unit_cost", "supplier_id"],
    )
    # A path is cheapest for deadlines before the next slower path arrives, so at most one matches.
    next_transit_days = F.lead("transit_days").over(
        Window.partitionBy(*ROUTE_KEYS).orderBy("transit_days")
    )
    paths = routes.withColumn("until", next_transit_days).select(
        F.struct("*").alias("way")
    )
    path = F.col("way")
    deadline = F.col("lead_time_days")
    join_condition = [
        *(F.col(key) == path[key] for key in ROUTE_KEYS),
        deadline.isNull() | (path.transit_days <= deadline),
        path.until.isNull() | (deadline < path.until),
    ]
    with_offers = transfers.join(fastest_offers, "medicine_id", "left")
    priced = with_offers.join(
        materialize_and_broadcast_if_small(paths), join_condition, "left"
    )
    decision = (
        F.when(path.isNull() & deadline.isNull(), "unreachable")
        .when(deadline.isNull(), "transfer")
        .when(Money.of(path.freight_per_unit) < Money.of("unit_cost"), "transfer")
        .otherwise("buy")
    )
    return priced.select(
        *transfers.columns,
        "way.rate_ids",
        "way.transit_days",
        value_of("units_moved", path.freight_per_unit).rupees().alias("freight_inr"),
        "supplier_id",
        "lead_time_days",
        value_of("units_moved", "unit_cost").rupees().alias("purchase_inr"),
        decision.alias("decision"),
    )


def _get_pareto_optimal_paths(paths: DataFrame) -> DataFrame:
    without_self_loops = paths.where(F.col("from_warehouse") != F.col("to_warehouse"))
    order_by = ["freight_per_unit", "legs", "rate_ids"]
    cheapest_per_duration = first_per_key(
        without_self_loops, [*ROUTE_KEYS, "transit_days"], order_by
    )
    return pareto_frontier(
        cheapest_per_duration, ROUTE_KEYS, "transit_days", "freight_per_unit"
    )
