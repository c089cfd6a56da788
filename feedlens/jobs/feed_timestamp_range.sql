-- Account rows committed in June 2024, bounds inclusive.
SELECT * FROM account_changes
WHERE _commit_timestamp >= TIMESTAMP '2024-06-01 00:00:00' AND _commit_timestamp <= TIMESTAMP '2024-06-30 23:59:59'
