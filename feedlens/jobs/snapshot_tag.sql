-- Tariff extract 2 tagged as postimages of version 2 at 1970-01-01 00:00:02.
SELECT tariff_code, zone, rate, currency, valid_from, remarks,
       'update_postimage' AS _change_type, CAST(2 AS BIGINT) AS _commit_version,
       TIMESTAMP '1970-01-01 00:00:02' AS _commit_timestamp
FROM tariff_snapshots WHERE snapshot_version = 2
