-- Account rows of versions 100 to 180 inclusive.
SELECT * FROM account_changes WHERE _commit_version >= 100 AND _commit_version <= 180
