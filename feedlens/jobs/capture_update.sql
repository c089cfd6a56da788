-- Pre- and postimages of closing every suspended current account as commit 366.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY tenant_id, account_id
           ORDER BY _commit_version DESC,
                    CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 ELSE 0 END DESC) AS rn
  FROM account_changes WHERE tenant_id IS NOT NULL AND account_id IS NOT NULL
),
cur AS (
  SELECT account_id, tenant_id, holder_name, email, status, balance, credit_limit, tags, address, opened_on, memo
  FROM ranked WHERE rn = 1 AND _change_type IN ('insert', 'update_postimage')
)
SELECT account_id, tenant_id, holder_name, email, status, balance, credit_limit, tags, address, opened_on, memo,
       'update_preimage' AS _change_type, CAST(366 AS BIGINT) AS _commit_version,
       TIMESTAMP '2025-01-01 00:00:00' AS _commit_timestamp
FROM cur WHERE status = 'suspended'
UNION ALL
SELECT account_id, tenant_id, holder_name, email, 'closed', balance, credit_limit, tags, address, opened_on,
       'was ' || status, 'update_postimage', CAST(366 AS BIGINT), TIMESTAMP '2025-01-01 00:00:00'
FROM cur WHERE status = 'suspended'
