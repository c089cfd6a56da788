-- Shelf table as of 2024-06-01: per key the last row by version (insert/postimage above preimage/delete), if present.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY sku, store_id
           ORDER BY _commit_version DESC,
                    CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 ELSE 0 END DESC) AS rn
  FROM shelf_changes
  WHERE _commit_timestamp <= TIMESTAMP '2024-06-01 00:00:00' AND sku IS NOT NULL AND store_id IS NOT NULL
)
SELECT store_id, sku, qty, unit_price, aisle, counted_at, note
FROM ranked WHERE rn = 1 AND _change_type IN ('insert', 'update_postimage')
