"""Revenue metrics based on list price, since sales records do not include a price."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.catalog.repricing import get_price_changes
from rxshelf.demand.totals import filter_history_window, units_sold
from rxshelf.functions.amounts import sum_if
from rxshelf.functions.dates import month_key, month_start, next_utc_midnight
from rxshelf.functions.money import Money, value_of
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.ordered import in_order, total
from rxshelf.operators.selection import union_all
from rxshelf.procurement.offers import lowest_cost
from rxshelf.quality.feeds import accepted_sales, filter_well_formed_sales


def abc_classes(
    sales: DataFrame,
    medicines: DataFrame,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank priced medicines by revenue and assign ABC classes.

    Class A runs until the cumulative revenue share reaches `a_share`, and class B until it reaches
    `b_share`. The rest are class C.
    """
    priced_medicines = medicines.where(Money.of("price_inr").as_double() > 0)
    revenues = (
        units_sold(sales)
        .join(priced_medicines, "medicine_id")
        .select(
            "medicine_id",
            value_of("quantity_sold", "price_inr").as_column().alias("revenue"),
        )
    )

    revenue = Money.held_in("revenue")
    prior = Money(F.col("exact"), F.col("excess"))
    ranking = in_order(revenues, [], [-revenue.excess, -revenue.exact, "medicine_id"])
    grand_total = Money.held_in(
        ranking.rows.select(revenue.total().as_column()).scalar()
    )
    abc_class = F.when(prior < grand_total * a_share, "A").when(
        prior < grand_total * b_share, "B"
    )
    ranking = ranking.before(
        exact=total(revenue.exact), excess=total(revenue.excess), ahead=total(F.lit(1))
    )
    return ranking.rows.select(
        "medicine_id",
        revenue.as_double().alias("revenue_inr"),
        (F.col("ahead") + 1).alias("revenue_rank"),
        (prior + revenue).share_of(grand_total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def manufacturer_monthly_revenue(
    sales: DataFrame, medicines: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return monthly units, revenue, margin at the lowest cost and unit growth per manufacturer."""
    pricing = medicines.join(lowest_cost(suppliers), "medicine_id", "left").select(
        "medicine_id", "manufacturer_name", "price_inr", "unit_cost"
    )
    units = F.col("quantity_sold")
    price = Money.of("price_inr")
    monthly_totals = (
        units_sold(sales.withColumn("month", month_start("sale_date")), "month")
        .join(pricing, "medicine_id")
        .groupBy("manufacturer_name", "month")
        .agg(
            F.sum(units).alias("units_sold"),
            (price * units).total().rupees().alias("revenue_inr"),
            ((price - Money.of("unit_cost")) * units)
            .total()
            .rupees()
            .alias("margin_inr"),
        )
    )
    by_month = Window.partitionBy("manufacturer_name").orderBy("month")
    is_consecutive = F.lag("month").over(by_month) == F.add_months("month", -1)
    growth = F.when(
        is_consecutive, F.col("units_sold") / F.lag("units_sold").over(by_month) - 1
    )
    return monthly_totals.withColumn("units_growth", growth).withColumn(
        "month", month_key("month")
    )


def revenue_bridge(
    sales: DataFrame, medicines: DataFrame, as_of: datetime, days: int = 91
) -> DataFrame:
    """Break down each manufacturer's revenue change between the last `days` and the prior period.

    The change is attributed to medicines that `started` or `stopped` selling and those that `grew`
    or `shrank`; the four components sum to the total change. Unpriced medicines are excluded.
    """
    is_recent = F.col("sale_date") > clock.days_ago(as_of, days)
    prior, current = F.col("before"), F.col("now")
    units_by_metric = {
        "earlier_revenue_inr": prior,
        "started_inr": F.when(prior == 0, current),
        "grew_inr": F.when((prior > 0) & (current > prior), current - prior),
        "shrank_inr": F.when((current > 0) & (current < prior), current - prior),
        "stopped_inr": F.when(current == 0, -prior),
        "recent_revenue_inr": current,
    }
    revenue_aggs = [
        value_of(units, "price_inr").total().rupees().alias(name)
        for name, units in units_by_metric.items()
    ]
    return (
        filter_history_window(sales, as_of, 2 * days)
        .groupBy("medicine_id")
        .agg(
            sum_if(~is_recent, "quantity_sold").alias("before"),
            sum_if(is_recent, "quantity_sold").alias("now"),
        )
        .join(medicines.where(F.isnotnull("price_inr")), "medicine_id")
        .groupBy("manufacturer_name")
        .agg(*revenue_aggs)
    )


def revenue_at_listed_price(
    sales_feed: DataFrame, catalog_feed: DataFrame, medicines: DataFrame
) -> DataFrame:
    """Compute revenue for each accepted sale at the price effective at the start of its day."""
    selling_days = (
        filter_well_formed_sales(sales_feed)
        .select("medicine_id", "sale_date")
        .distinct()
    )
    prices = _join_prices_as_of(selling_days, catalog_feed, medicines)
    priced_sales = lookup_join(
        accepted_sales(sales_feed, medicines), prices, ["medicine_id", "sale_date"]
    )
    return priced_sales.select(
        "transaction_id",
        "medicine_id",
        "sale_date",
        "price_inr",
        "price_changed_at",
        value_of("quantity_sold", "price_inr").rupees().alias("revenue_inr"),
    )


def _join_prices_as_of(
    days: DataFrame, catalog_feed: DataFrame, medicines: DataFrame
) -> DataFrame:
    """Look up the effective price for each medicine and date with an as-of join.

    A medicine's timeline has at most one price change row and one lookup row per date.
    """
    price_changes = (
        get_price_changes(catalog_feed)
        .groupBy("medicine_id", next_utc_midnight("changed_at").alias("sale_date"))
        .agg(F.max(F.struct("changed_at", "message_id", "price_inr")).alias("change"))
    )
    timeline = union_all([price_changes, days.withColumn("is_ask", F.lit(True))])
    by_date = Window.partitionBy("medicine_id").orderBy(
        "sale_date", F.asc_nulls_first("is_ask")
    )
    return (
        timeline.withColumn("change", F.last("change", ignorenulls=True).over(by_date))
        .where("is_ask")
        .join(medicines, "medicine_id")
        .select(
            "medicine_id",
            "sale_date",
            F.coalesce("change.price_inr", "price_inr").alias("price_inr"),
            F.col("change.changed_at").alias("price_changed_at"),
        )
    )
