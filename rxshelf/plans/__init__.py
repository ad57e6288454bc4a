"""Jobs that write data: loading the store, applying feeds to it, and exporting from it.

Jobs that modify the store take an open transaction, so several can commit atomically:

    with store.transaction() as tx:
        merge_catalog(tx, catalog_feed)
        append_sales(tx, sales_feed)
"""
