"""Supplier cost inflation and potential savings from generic substitution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.demand.totals import units_sold
from rxshelf.functions.money import Money, value_of
from rxshelf.functions.text import squash
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.selection import last_per_key
from rxshelf.procurement.offers import OFFER_KEY, lowest_cost
from rxshelf.quality.rules import filter_well_formed
from rxshelf.scratch import materialize

# Brands are equivalent if they match on all of these columns, ignoring case and whitespace.
_FORMULATION_KEY = ["short_composition1", "short_composition2", "pack_size_label"]


def supplier_cost_inflation(
    offer_feed: DataFrame, suppliers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compare each supplier's latest quotes with its best stored terms for the same medicines.

    `cost_index` is a Laspeyres index weighted by sales volume: the cost of the units sold to date
    at the quoted prices, divided by their cost at the stored prices.
    """
    well_formed_quotes = filter_well_formed("suppliers", offer_feed).drop("batch_id")
    latest_quotes = last_per_key(
        well_formed_quotes, OFFER_KEY, ["quoted_at", "message_id"]
    )
    stored_terms = suppliers.groupBy(OFFER_KEY).agg(
        F.min("unit_cost").alias("stored_cost"),
        F.min("lead_time_days").alias("stored_lead_time"),
    )
    quoted_spend, stored_spend = (
        value_of("quantity_sold", cost_col).total()
        for cost_col in ("unit_cost", "stored_cost")
    )
    return (
        lookup_join(
            latest_quotes.join(stored_terms, OFFER_KEY),
            units_sold(sales),
            "medicine_id",
            "left",
        )
        .groupBy("supplier_name")
        .agg(
            F.count("*").alias("medicines_requoted"),
            F.count_if(F.col("unit_cost") > F.col("stored_cost")).alias("cost_rises"),
            F.count_if(F.col("unit_cost") < F.col("stored_cost")).alias("cost_cuts"),
            (quoted_spend - stored_spend).rupees().alias("extra_spend_inr"),
            quoted_spend.share_of(stored_spend).alias("cost_index"),
            F.avg(F.col("lead_time_days") - F.col("stored_lead_time")).alias(
                "mean_days_slower"
            ),
        )
    )


def generic_savings(
    sales: DataFrame, medicines: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return sold medicines with a cheaper equivalent brand and what switching would have saved.

    A medicine's cost is its lowest positive offer. The equivalent is the cheapest active medicine
    with the same composition and pack size, with ties broken by lowest ID. Aggregating each
    formulation to its cheapest brand avoids a pairwise comparison.
    """
    medicine_costs = materialize(
        lowest_cost(suppliers.where(F.col("unit_cost") > 0))
        .join(medicines, "medicine_id")
        .join(units_sold(sales), "medicine_id", "left")
        .withColumns({col_name: squash(col_name) for col_name in _FORMULATION_KEY})
        .where((F.col("short_composition1") != "") & (F.col("pack_size_label") != ""))
        .select(
            "medicine_id",
            "quantity_sold",
            "unit_cost",
            "is_discontinued",
            *_FORMULATION_KEY
        )
    )
    cheapest_brands = (
        medicine_costs.where(~F.col("is_discontinued"))
        .groupBy(_FORMULATION_KEY)
        .agg(F.min(F.struct("unit_cost", "medicine_id")).alias("best"))
    )
    savings_per_unit = Money.of("unit_cost") - Money.of("best.unit_cost")
    return (
        lookup_join(
            medicine_costs.dropna(subset="quantity_sold"),
            cheapest_brands,
            _FORMULATION_KEY,
        )
        .where(F.col("best.unit_cost") < F.col("unit_cost"))
        .select(
            "medicine_id",
            F.col("quantity_sold").alias("units_sold"),
            "unit_cost",
            F.col("best.medicine_id").alias("equivalent_id"),
            F.col("best.unit_cost").alias("equivalent_cost"),
            (savings_per_unit * "quantity_sold").rupees().alias("savings_inr"),
        )
    )
