-- Shelf rows committed at or after 2024-07-15.
SELECT * FROM shelf_changes WHERE _commit_timestamp >= TIMESTAMP '2024-07-15 00:00:00'
