-- The column spec as stored.
SELECT table_name, column_name, column_pos, is_key, is_ignore FROM column_spec
