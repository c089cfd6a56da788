-- Distinct table names of the spec.
SELECT DISTINCT table_name FROM column_spec WHERE table_name IS NOT NULL
