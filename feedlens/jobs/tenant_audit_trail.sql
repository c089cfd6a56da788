-- Every image of tenant 40017, by account and version.
SELECT * FROM account_changes WHERE tenant_id = 40017 ORDER BY account_id NULLS FIRST, _commit_version
