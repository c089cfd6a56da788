-- Student rows tagged old (insert, preimage) or new (postimage); deletes dropped.
SELECT *, CASE WHEN _change_type = 'update_postimage' THEN 'new' ELSE 'old' END AS side
FROM student_changes
WHERE _change_type IN ('insert', 'update_preimage', 'update_postimage')
