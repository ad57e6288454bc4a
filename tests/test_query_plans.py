"""Regression tests for the physical plan properties that keep reports efficient at scale."""

import re

import pytest

from rxshelf.operators.joins import MAX_BROADCAST_BYTES_SETTING
from rxshelf.quality.feeds import valid_counts
from rxshelf.registry import all_queries
from rxshelf.sources.dataset import Dataset
from tests.support import physical_plan, settings


@pytest.fixture
def plan_of(spark, strained, awkward_dir, monkeypatch):
    """Return a function that gets the physical plans of a query's result and its checkpoints."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return lambda name: "\n".join(
        [physical_plan(all_queries()[name](spark, awkward_dir)), *plans]
    )


@pytest.fixture
def shuffled_by(spark, plan_of):
    """Yield a function that lists the input columns of each hash shuffle in a query.

    Broadcasting is enabled for DataFrames whose measured size is small enough.
    """
    with settings(spark, {MAX_BROADCAST_BYTES_SETTING: "1000000"}):
        yield lambda name: re.findall(
            r"\) Exchange\nInput (.*)\nArguments: hash", plan_of(name)
        )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("expiring_soon", "GreaterThanOrEqual(expiry_date,2026-05-25)"),
        ("overstock_near_expiry", "LessThanOrEqual(expiry_date,2026-08-22)"),
        ("discontinued_in_stock", "EqualTo(is_discontinued,true)"),
        ("expired_stock_rollup", "LessThan(expiry_date,2026-05-25)"),
        ("top_fast_movers", "GreaterThanOrEqual(sale_date,2026-02-23)"),
        ("sourcing_gaps", "GreaterThanOrEqual(sale_date,2026-02-23)"),
        ("demand_trend_fit", "GreaterThanOrEqual(sale_date,2025-05-25)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name", ["low_stock_alert", "top_fast_movers", "sales_spikes", "reorder_quantity"]
)
def test_top_n_queries_avoid_global_sort_and_prune_unused_columns(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert not re.search("transaction_id|short_composition|last_restocked_date", plan)


@pytest.mark.parametrize("name", ["low_stock_alert", "expiring_soon"])
def test_alert_queries_do_not_shuffle(plan_of, name):
    assert not re.search(r"\) Exchange", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "top_fast_movers",
        "sales_velocity",
        "reorder_quantity",
        "idle_stock",
        "ingredient_outbreak_signal",
        "manufacturer_monthly_revenue",
        "reorder_rule_backtest",
        "catalog_search_sql",
    ],
)
def test_sales_rows_are_aggregated_before_any_shuffle(plan_of, name):
    plan = plan_of(name)
    # Match quantity_sold, or sale_date if the query does not read the quantity.
    scanned = re.findall(
        r"Scan parquet *\nOutput .*?((?:quantity_sold|sale_date)#\d+L?)", plan
    )
    shuffled = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert scanned and shuffled
    assert not any(column in columns for column in scanned for columns in shuffled)


def test_rule_backtest_avoids_daily_row_sorts_explodes_and_window_functions(plan_of):
    plan = plan_of("reorder_rule_backtest")
    sorts = re.findall(r"\) Sort\nInput (.*)", plan)
    assert sorts and not any("day_qty#" in columns for columns in sorts)
    assert not re.search(r"\) (Generate|Window)", plan)


def test_rule_backtest_uses_all_shuffle_partitions(spark, awkward_dir):
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        result = all_queries()["reorder_rule_backtest"](spark, awkward_dir)
        assert result.rdd.getNumPartitions() == 23


@pytest.mark.parametrize("name", ["top_fast_movers"])
def test_top_n_name_lookup_does_not_shuffle_catalog(shuffled_by, name):
    shuffles = shuffled_by(name)
    assert shuffles and not any("name#" in columns for columns in shuffles)


def test_medicine_id_validation_does_not_shuffle_feed(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(valid_counts(data.read("stock_feed"), data.medicines))
    assert "BroadcastHashJoin" in plan and not re.search(r"\) Exchange", plan)


def test_catalog_search_filters_to_matches_before_aggregating(spark, awkward_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(all_queries()["catalog_search_sql"](spark, awkward_dir))
    aggregate_pattern = r"HashAggregate .*\n.*Union .*\n(.*Project .*\n)?.*"
    assert re.search(aggregate_pattern + "BroadcastHashJoin LeftSemi", plan)
