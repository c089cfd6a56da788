-- Per account key: commits, updates, deletes and uncollapsed pair count.
SELECT tenant_id, account_id,
       count(DISTINCT _commit_version) AS commits,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS updates,
       count(*) FILTER (WHERE _change_type = 'delete') AS deletes,
       count(*) FILTER (WHERE _change_type IN ('insert', 'update_preimage'))
         * count(*) FILTER (WHERE _change_type = 'update_postimage') AS candidate_pairs
FROM account_changes
WHERE tenant_id IS NOT NULL AND account_id IS NOT NULL
GROUP BY tenant_id, account_id
