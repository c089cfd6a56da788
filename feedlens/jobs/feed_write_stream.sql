-- The whole account feed, unchanged.
SELECT * FROM account_changes
