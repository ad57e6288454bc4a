"""Cost-aware purchasing: budget allocation and economic order quantities."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.clock import HISTORY_DAYS
from rxshelf.demand.totals import daily_history, daily_demand_stats, units_sold
from rxshelf.functions.money import Money
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.ordered import in_order, total
from rxshelf.operators.selection import first_per_key
from rxshelf.procurement.reorder import (
    SAFETY_Z_SCORE,
    days_of_cover,
    purchase_orders,
    safety_stock,
)
from rxshelf.schemas import Tables
from rxshelf.scratch import materialize

_DAYS_PER_YEAR = 365


def budgeted_purchase_orders(
    tables: Tables, as_of: datetime, budget_inr: Decimal | int | None = None
) -> DataFrame:
    """Rank purchase order lines by urgency and flag those that fit within the budget.

    The budget defaults to half the total order cost. `slack_days` is days of cover minus lead
    time, and is negative if stock runs out before delivery. Lines are funded strictly in
    ascending `slack_days` order, so a cheaper line is never funded ahead of a more urgent one.
    """
    medicines, inventory, sales, suppliers = tables
    sales_totals = materialize(units_sold(sales))
    slack_days = (F.col("cover_days") - F.col("lead_time_days")).alias("slack_days")
    order_lines = materialize(
        purchase_orders(inventory, medicines, sales_totals, suppliers, as_of)
        .join(days_of_cover(sales_totals, inventory, suppliers, as_of), "medicine_id")
        .select(
            "medicine_id", "supplier_name", "order_qty", "order_cost_inr", slack_days
        )
    )
    cost = Money.of("order_cost_inr")
    if budget_inr is None:
        budget = Money.held_in(
            order_lines.select(cost.total().as_column()).scalar()
        ) * Decimal("0.5")
    else:
        budget = Money.of(F.lit(float(budget_inr)))
    prioritized = in_order(order_lines, [], ["slack_days", "medicine_id"])
    prioritized = prioritized.before(
        exact=total(cost.exact), excess=total(cost.excess), ahead=total(F.lit(1))
    )
    cumulative_cost = Money(F.col("exact"), F.col("excess")) + cost
    return prioritized.rows.select(
        (F.col("ahead") + 1).alias("priority"),
        *order_lines.columns,
        cumulative_cost.rupees().alias("cumulative_cost_inr"),
        (~(budget < cumulative_cost)).alias("is_funded"),
    )


def economic_order_quantities(
    sales: DataFrame,
    medicines: DataFrame,
    suppliers: DataFrame,
    as_of: datetime,
    cost_per_order: float = 500.0,
    holding_rate: float = 0.25,
    z_score: float = SAFETY_Z_SCORE,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return the offer and lot size that minimize annual cost per active medicine with sales.

    Annual cost is the sum of purchase cost, ordering cost (`cost_per_order` rupees per order) and
    holding cost (`holding_rate` times the stock value). Holding cost includes safety stock, so an
    offer with a longer lead time must be cheaper to be selected. The lot size follows Harris's
    economic order quantity (EOQ) formula. Offers without a positive cost are excluded.
    """
    demand = (
        daily_history(sales, as_of, history_days)
        .groupBy("medicine_id")
        .agg(*daily_demand_stats(history_days))
        .join(medicines.where(~F.col("is_discontinued")), "medicine_id", "left_semi")
    )
    annual_demand = F.col("mean_daily") * _DAYS_PER_YEAR
    unit_cost = F.col("unit_cost")
    unit_holding_cost = unit_cost * holding_rate
    eoq = F.sqrt(annual_demand * (2 * cost_per_order) / unit_holding_cost)
    # At the EOQ, annual ordering cost equals the cost of holding half a lot.
    annual_cost = annual_demand * unit_cost + unit_holding_cost * (
        eoq + safety_stock(z_score)
    )
    offer_costs = lookup_join(
        suppliers.where(unit_cost > 0), demand, "medicine_id"
    ).select(
        "medicine_id",
        "supplier_id",
        "supplier_name",
        F.greatest(F.round(eoq), F.lit(1)).cast("long").alias("order_qty"),
        (eoq / F.col("mean_daily")).alias("cycle_days"),
        annual_cost.alias("yearly_cost_inr"),
    )
    return first_per_key(
        offer_costs, ["medicine_id"], ["yearly_cost_inr", "supplier_id"]
    )
