-- Account feed with key and tracked columns in position order, then the metadata.
SELECT tenant_id, account_id, email, status, balance, credit_limit, tags, address, opened_on,
       _change_type, _commit_version, _commit_timestamp
FROM account_changes
