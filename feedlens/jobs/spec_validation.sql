-- Problems of the column spec against the tables it names.
WITH spec AS (
  SELECT table_name, column_name, column_pos,
         CASE WHEN is_ignore IS NOT FALSE THEN 'ignored' WHEN is_key IS TRUE THEN 'key' ELSE 'tracked' END AS role
  FROM column_spec WHERE table_name IS NOT NULL
),
tabs AS (SELECT DISTINCT table_name FROM spec),
cols AS (SELECT table_name, lower(column_name) AS lname FROM information_schema.columns)
SELECT table_name, NULL AS column_name, 'no input' AS problem FROM tabs
WHERE table_name NOT IN (SELECT table_name FROM information_schema.tables)
UNION ALL
SELECT s.table_name, s.column_name, 'unknown column' FROM spec s
WHERE s.role <> 'ignored' AND s.column_name IS NOT NULL
  AND s.table_name IN (SELECT table_name FROM information_schema.tables)
  AND NOT EXISTS (SELECT 1 FROM cols c WHERE c.table_name = s.table_name AND c.lname = lower(s.column_name))
UNION ALL
SELECT table_name, min(column_name), 'repeated column' FROM spec WHERE column_name IS NOT NULL
GROUP BY table_name, lower(column_name) HAVING count(*) > 1
UNION ALL
SELECT table_name, NULL, 'no key' FROM tabs
WHERE table_name NOT IN (SELECT table_name FROM spec WHERE role = 'key' AND column_name IS NOT NULL)
UNION ALL
SELECT table_name, NULL, 'no tracked column' FROM tabs
WHERE table_name NOT IN (SELECT table_name FROM spec WHERE role = 'tracked' AND column_name IS NOT NULL)
UNION ALL
SELECT table_name, column_name, 'name clash' FROM spec
WHERE (role = 'key' AND lower(column_name) IN ('sysdate', 'variable', 'value'))
   OR (role = 'tracked' AND lower(column_name) = 'sysdate')
