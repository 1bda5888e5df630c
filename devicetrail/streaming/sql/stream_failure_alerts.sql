SELECT to_timestamp((floor(epoch(event_time) / 3600) - hours_back) * 3600) AS window_start,
    caps.device_os, count(*) AS play_count, count(*) FILTER (failed) AS failure_count,
    play_count >= 20 AND 4 * failure_count >= play_count AS is_alert
FROM videos, range(6) offsets(hours_back)
WHERE on_time AND event_name IN ('VIDEO_OK', 'VIDEO_FAILURE') AND caps.device_os <> ''
GROUP BY 1, 2
