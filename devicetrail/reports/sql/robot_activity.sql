WITH hits AS (
    SELECT index_name, caps.device_id, host, path, bytes, count(request_second) OVER (
        PARTITION BY index_name, caps.device_id
        ORDER BY request_second RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING
    ) AS rate
    FROM access WHERE lower(caps.is_robot) = 'true'
)
SELECT index_name, device_id, count(*) AS request_count, count(DISTINCT host) AS host_count,
    count(DISTINCT path) AS path_count, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    count(*) / (SELECT count(*) FROM access a WHERE a.index_name = hits.index_name) AS site_share,
    max(rate) AS peak_per_minute
FROM hits
GROUP BY index_name, device_id
