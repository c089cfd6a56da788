-- Feed of a new students table: commit 1 inserts the current students, commit 2 raises grade and year of names starting with T.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY student_id
           ORDER BY _commit_version DESC,
                    CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 ELSE 0 END DESC) AS rn
  FROM student_changes WHERE student_id IS NOT NULL
),
cur AS (SELECT student_id, name, grade, year, age FROM ranked WHERE rn = 1 AND _change_type IN ('insert', 'update_postimage'))
SELECT student_id, name, grade, year, age, 'insert' AS _change_type, CAST(1 AS BIGINT) AS _commit_version,
       TIMESTAMP '2025-01-01 00:00:00' AS _commit_timestamp
FROM cur
UNION ALL
SELECT student_id, name, grade, year, age, 'update_preimage', CAST(2 AS BIGINT), TIMESTAMP '2025-01-02 00:00:00'
FROM cur WHERE name LIKE 'T%'
UNION ALL
SELECT student_id, name, grade + 1, year + 1, age, 'update_postimage', CAST(2 AS BIGINT), TIMESTAMP '2025-01-02 00:00:00'
FROM cur WHERE name LIKE 'T%'
