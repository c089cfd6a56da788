-- Student rows from version 2 on.
SELECT * FROM student_changes WHERE _commit_version >= 2
