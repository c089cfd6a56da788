-- Per commit of the account feed: inserted, updated and deleted row counts.
SELECT _commit_version, _commit_timestamp,
       count(*) FILTER (WHERE _change_type = 'insert') AS rows_inserted,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS rows_updated,
       count(*) FILTER (WHERE _change_type = 'delete') AS rows_deleted
FROM account_changes
GROUP BY _commit_version, _commit_timestamp
