"""Entry points that run the procurement analyses on the tables in an input directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rxshelf.clock import SNAPSHOT_TIME
from rxshelf.procurement import backtests, buying, costs, offers, reorder, suppliers
from rxshelf.sources.dataset import Dataset


def reorder_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 largest reorder quantities for low-stock inventory rows."""
    dataset = Dataset(spark, data_dir)
    return reorder.reorder_quantity(
        dataset.sales, dataset.medicines, dataset.inventory, dataset.suppliers
    )


def days_of_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute days of cover per medicine with sales and flag stockouts expected before delivery."""
    dataset = Dataset(spark, data_dir)
    return reorder.days_of_cover(
        dataset.sales, dataset.inventory, dataset.suppliers, as_of
    )


def reorder_rule_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Measure how often the reorder quantity would have fallen short of historical demand."""
    dataset = Dataset(spark, data_dir)
    return backtests.reorder_rule_backtest(dataset.sales, dataset.suppliers, as_of)


def safety_stock_levels(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute reorder points from demand variability, alongside the stored reorder levels."""
    dataset = Dataset(spark, data_dir)
    return reorder.safety_stock_levels(
        dataset.sales, dataset.suppliers, dataset.inventory, as_of
    )


def reorder_level_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare last year's fill rate under the stored and the derived reorder levels."""
    dataset = Dataset(spark, data_dir)
    return backtests.reorder_level_backtest(
        dataset.sales, dataset.suppliers, dataset.inventory, as_of
    )


def economic_order_quantities(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each medicine's offer and lot size minimizing purchase, ordering and holding cost."""
    dataset = Dataset(spark, data_dir)
    return buying.economic_order_quantities(
        dataset.sales, dataset.medicines, dataset.suppliers, as_of
    )


def budgeted_purchase_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Rank order lines by urgency and flag those funded by a budget of half their total cost."""
    return buying.budgeted_purchase_orders(Dataset(spark, data_dir).tables(), as_of)


def fastest_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest lead time per medicine."""
    return offers.fastest_lead_time(Dataset(spark, data_dir).suppliers)


def supplier_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the offers for the ten top-selling medicines by cost and by lead time."""
    dataset = Dataset(spark, data_dir)
    return offers.supplier_cost_ranking(
        dataset.sales, dataset.medicines, dataset.suppliers
    )


def supplier_tradeoff_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each medicine's Pareto-optimal offers and the extra cost of faster delivery."""
    return offers.supplier_tradeoff_offers(Dataset(spark, data_dir).suppliers)


def offer_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of cost and lead time per supplier and medicine."""
    dataset = Dataset(spark, data_dir)
    return offers.offer_terms_history(dataset.read("offer_feed"), dataset.medicines)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each supplier's coverage, cheapest and fastest counts, and typical terms."""
    dataset = Dataset(spark, data_dir)
    return suppliers.supplier_scorecard(dataset.suppliers, dataset.medicines)


def sourcing_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find recently sold medicines with one supplier or none; the reorder report omits the latter."""
    medicines, inventory, sales, supplier_offers = Dataset(spark, data_dir).tables()
    return suppliers.sourcing_gaps(sales, medicines, supplier_offers, inventory, as_of)


def supplier_loss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the extra cost and unmet demand that losing each supplier would cause."""
    dataset = Dataset(spark, data_dir)
    return suppliers.supplier_loss_impact(dataset.suppliers, dataset.sales)


def supplier_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten suppliers by demand coverage, to support supplier consolidation."""
    dataset = Dataset(spark, data_dir)
    return suppliers.supplier_shortlist(dataset.suppliers, dataset.sales)


def supplier_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's cost index, adjusted for its product mix and competitors."""
    return suppliers.supplier_cost_index(Dataset(spark, data_dir).suppliers)


def supplier_cost_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cost and lead time changes in each supplier's latest quotes, for negotiations."""
    dataset = Dataset(spark, data_dir)
    return costs.supplier_cost_inflation(
        dataset.read("offer_feed"), dataset.suppliers, dataset.sales
    )


def generic_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the savings from switching each sold medicine to its cheapest equivalent brand."""
    dataset = Dataset(spark, data_dir)
    return costs.generic_savings(dataset.sales, dataset.medicines, dataset.suppliers)
