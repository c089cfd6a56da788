-- The whole student feed by student, then version.
SELECT * FROM student_changes ORDER BY student_id NULLS FIRST, _commit_version
