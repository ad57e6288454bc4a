"""Daily pipeline: apply all feeds to the store, then publish the reports."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.operators.selection import union_with_labels, sum_by
from rxshelf.plans import exports, feeds, tables
from rxshelf.sources.dataset import Dataset
from rxshelf.sources.store import Store

_log = logging.getLogger(__name__)

# The catalog runs first so that the other feeds can reference new medicines. Deletes run last.
_FEED_JOBS = {
    "catalog_feed": feeds.merge_catalog,
    "stock_feed": feeds.merge_stock,
    "sales_feed": feeds.append_sales,
    "offer_feed": feeds.merge_offers,
    "medicine_removals": tables.cascade_delete,
}


def update_and_publish(
    inputs: Dataset, store: Store, out_dir: str, as_of: datetime
) -> dict[str, DataFrame]:
    """Apply the feeds and deletes in one transaction, and regenerate every report.

    The commit records a fingerprint of the feeds, so a rerun with the same feeds only publishes.
    Reapplying them is not idempotent: a deleted medicine's messages would now be invalid, so
    conflicting messages would be accepted in their place. Returns the reports as read back.
    """
    feed_dfs = {name: inputs.read(name) for name in _FEED_JOBS}
    fingerprint = _fingerprint(feed_dfs)
    with store.transaction() as tx:
        if tx.marks.get(tables.APPLIED_FEEDS) == fingerprint:
            _log.info("these feeds have been applied already")
        else:
            for name, job in _FEED_JOBS.items():
                _log.info("applying %s", name)
                job(tx, feed_dfs[name])
            tx.marks[tables.APPLIED_FEEDS] = fingerprint
    return exports.run_reports(store.tables(), as_of, out_dir)


def _fingerprint(feed_dfs: dict[str, DataFrame]) -> dict[str, str]:
    """Return an order-independent fingerprint of each feed: its row count and sum of row hashes."""
    row_hash = F.xxhash64("*").cast("decimal(28,0)").alias("hashes")
    hashes = union_with_labels(
        {name: df.select(row_hash) for name, df in feed_dfs.items()}, "feed"
    )
    return {
        row.feed: f"{row.row_count}:{row.hashes}"
        for row in sum_by(hashes, "feed").collect()
    }
