WITH configurations AS (
    SELECT form_factor, device_id, coalesce(device_os_version, '') AS device_os_version,
        count(*) AS record_count
    FROM capability_records WHERE form_factor <> '' AND device_id <> ''
    GROUP BY ALL
)
SELECT form_factor, (row_number() OVER ranked)::INT AS coverage_rank, device_id, device_os_version,
    record_count, sum(record_count) OVER ranked / sum(record_count) OVER whole AS cumulative_share
FROM configurations
WINDOW whole AS (PARTITION BY form_factor),
    ranked AS (PARTITION BY form_factor ORDER BY record_count DESC, device_id, device_os_version)
QUALIFY 10 * (sum(record_count) OVER ranked - record_count) < 9 * sum(record_count) OVER whole
