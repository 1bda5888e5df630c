WITH plays AS (
    SELECT DISTINCT event_id, failed, caps.brand_name, caps.device_os, caps.device_os_version
    FROM videos WHERE event_name IN ('VIDEO_OK', 'VIDEO_FAILURE')
)
SELECT brand_name, device_os, device_os_version,
    count(*) AS play_count, count(*) FILTER (failed) AS failure_count,
    avg(failed::INT) AS failure_rate,
    avg(failed::INT) / (SELECT nullif(avg(failed::INT), 0) FROM plays) AS failure_lift
FROM plays
GROUP BY brand_name, device_os, device_os_version
