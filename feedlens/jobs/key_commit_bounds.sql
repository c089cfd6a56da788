-- Earliest and latest commit time per account key, over every change type.
SELECT tenant_id, account_id,
       min(_commit_timestamp) AS first_commit_timestamp,
       max(_commit_timestamp) AS last_commit_timestamp
FROM account_changes
WHERE tenant_id IS NOT NULL AND account_id IS NOT NULL
GROUP BY tenant_id, account_id
