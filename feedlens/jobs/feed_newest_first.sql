-- The whole shelf feed by sku, store, then newest commit first.
SELECT * FROM shelf_changes ORDER BY sku NULLS FIRST, store_id NULLS FIRST, _commit_timestamp DESC
