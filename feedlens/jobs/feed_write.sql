-- The whole student feed, unchanged.
SELECT * FROM student_changes
