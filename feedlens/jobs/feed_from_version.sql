-- Student rows from version 30 on.
SELECT * FROM student_changes WHERE _commit_version >= 30
