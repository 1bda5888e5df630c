SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, caps.brand_name,
    count(*) AS event_count, count(*) FILTER (failed) AS failure_count
FROM videos WHERE on_time
GROUP BY ALL
