WITH sightings AS (
    SELECT DISTINCT event_id, event_time, client, caps.device_id, caps.device_os,
        caps.device_os_version AS to_version
    FROM videos WHERE event_time IS NOT NULL AND client IS NOT NULL
),
steps AS (
    SELECT *, lag(to_version) OVER (
        PARTITION BY client, device_id, device_os ORDER BY event_time, event_id
    ) AS from_version
    FROM sightings WHERE device_id <> '' AND device_os <> '' AND to_version <> ''
)
SELECT device_os, from_version, to_version,
    count(*) AS change_count, count(DISTINCT (client, device_id)) AS device_count
FROM steps WHERE from_version <> to_version
GROUP BY ALL
