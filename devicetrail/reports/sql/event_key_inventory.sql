SELECT name AS key_name, count(*) AS event_count,
    count(*) / (SELECT count(*) FROM json_events WHERE origin = 'message') AS event_share,
    count(*) FILTER (coalesce(value, '') = '') AS blank_count,
    count(DISTINCT value) AS value_count, min(received_at) AS first_seen,
    name IN (
        'Event', 'Video-id', 'Video_id', 'User-Agent', 'X-Operamini-Phone-Ua',
        'X-Ucbrowser-Device-Ua', 'X-Forwarded-For', 'Clientip', 'Accept', 'Accept-Language',
        'Accept-Encoding', 'Accept-Charset', 'Save-Data', 'Sec-Fetch-Site', 'Sec-Fetch-Mode',
        'X-Ucbrowser-Ua', 'X-Operamini-Features', 'X-Operamini-Phone', 'X-Clacks-Overhead',
        'Request-Context', 'Correlation-Context', 'X-Ms-Request-Root-Id', 'X-Ms-Request-Id'
    ) AS is_typed
FROM json_fields WHERE origin = 'message'
GROUP BY name
