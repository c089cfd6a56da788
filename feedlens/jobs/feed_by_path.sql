-- Shelf rows of versions 1 to 150.
SELECT * FROM shelf_changes WHERE _commit_version BETWEEN 1 AND 150
