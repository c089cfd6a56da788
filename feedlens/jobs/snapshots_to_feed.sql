-- Tariff extract 2 as preimages and extract 3 as postimages, in one bag.
SELECT tariff_code, zone, rate, currency, valid_from, remarks,
       'update_preimage' AS _change_type, CAST(2 AS BIGINT) AS _commit_version,
       TIMESTAMP '1970-01-01 00:00:02' AS _commit_timestamp
FROM tariff_snapshots WHERE snapshot_version = 2
UNION ALL
SELECT tariff_code, zone, rate, currency, valid_from, remarks,
       'update_postimage', CAST(3 AS BIGINT), TIMESTAMP '1970-01-01 00:00:03'
FROM tariff_snapshots WHERE snapshot_version = 3
