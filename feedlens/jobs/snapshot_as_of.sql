-- Accounts as of version 180: per key the last row by version (insert/postimage above preimage/delete), if present.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY tenant_id, account_id
           ORDER BY _commit_version DESC,
                    CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 ELSE 0 END DESC) AS rn
  FROM account_changes WHERE _commit_version <= 180 AND tenant_id IS NOT NULL AND account_id IS NOT NULL
)
SELECT account_id, tenant_id, holder_name, email, status, balance, credit_limit, tags, address, opened_on, memo
FROM ranked WHERE rn = 1 AND _change_type IN ('insert', 'update_postimage')
