WITH shares AS (
    SELECT week_start, device_os, device_os_version, count(*) AS event_count,
        count(*) / sum(count(*)) OVER (PARTITION BY week_start, device_os) AS version_share
    FROM (
        SELECT date_trunc('week', event_time AT TIME ZONE 'UTC')::DATE AS week_start,
            caps.device_os, caps.device_os_version
        FROM videos WHERE event_time IS NOT NULL
    )
    WHERE device_os <> '' AND device_os_version <> ''
    GROUP BY week_start, device_os, device_os_version
)
SELECT shares.*, earlier.version_share AS previous_share
FROM shares
LEFT JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM shares) earlier
    USING (week_start, device_os, device_os_version)
