WITH records AS (
    SELECT nullif(caps.device_os, '') AS os, nullif(caps.device_os_version, '') AS version,
        nullif(regexp_extract(caps.resolution_height, '^[0-9]{1,9}$'), '')::INT AS height,
        nullif(regexp_extract(caps.resolution_width, '^[0-9]{1,9}$'), '')::INT AS width,
        lower(caps.is_tablet) = 'true' AS tablet,
        lower(caps.is_smartphone) = 'true' OR lower(caps.is_mobile) = 'true'
            OR (lower(caps.is_phone) = 'true' AND lower(caps.is_tablet) = 'false') AS handset
    FROM message_events
    WHERE message_id NOT IN (SELECT message_id FROM message_events WHERE outcome = 'failed')
),
entries(report, device_os, device_os_version, resolution_height, resolution_width) AS (
    SELECT 'os_counts', os, NULL, NULL, NULL FROM records WHERE os IS NOT NULL
    UNION ALL
    SELECT 'os_version_counts', os, version, NULL, NULL FROM records WHERE os || version IS NOT NULL
    UNION ALL
    SELECT 'smartphone_top_5_screensizes', NULL, NULL, height, width
    FROM records WHERE handset AND height + width IS NOT NULL
    UNION ALL
    SELECT 'tablet_top_5_screensizes', NULL, NULL, height, width
    FROM records WHERE tablet AND height + width IS NOT NULL
)
SELECT report,
    row_number() OVER (
        PARTITION BY report
        ORDER BY record_count DESC, device_os, device_os_version, resolution_height, resolution_width
    )::INT AS report_rank,
    * EXCLUDE (report)
FROM (SELECT *, count(*) AS record_count FROM entries GROUP BY ALL)
QUALIFY report LIKE 'os%' OR report_rank <= 5
