SELECT video_id, count(*) AS event_count,
    count(*) FILTER (form_factor = 'Smartphone') AS smartphone_count,
    count(*) FILTER (form_factor = 'Tablet') AS tablet_count,
    count(*) FILTER (form_factor = 'Desktop') AS desktop_count,
    event_count - smartphone_count - tablet_count - desktop_count AS other_count,
    count(DISTINCT client) AS client_count,
    list_sort(list(width), 'ASC', 'NULLS LAST')[(count(width) + 1) // 2] AS median_width
FROM (
    SELECT video_id, client, caps.form_factor,
        nullif(regexp_extract(caps.resolution_width, '^[0-9]{1,9}$'), '')::INT AS width
    FROM videos WHERE video_id IS NOT NULL
)
GROUP BY video_id
