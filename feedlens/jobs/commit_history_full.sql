-- Every logged account commit with the feed's row counts of that version.
SELECT l.commit_version, l.commit_timestamp, l.operation, l.user_name,
       (SELECT count(*) FROM account_changes f WHERE f._commit_version = l.commit_version AND f._change_type = 'insert') AS rows_inserted,
       (SELECT count(*) FROM account_changes f WHERE f._commit_version = l.commit_version AND f._change_type = 'update_postimage') AS rows_updated,
       (SELECT count(*) FROM account_changes f WHERE f._commit_version = l.commit_version AND f._change_type = 'delete') AS rows_deleted
FROM commit_log l
WHERE l.table_name = 'account_changes'
