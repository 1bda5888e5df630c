WITH events AS (
    SELECT DISTINCT event_id, client, agent, event_time, failed, caps.form_factor
    FROM videos WHERE on_time AND client IS NOT NULL AND agent IS NOT NULL
),
steps AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER (
        PARTITION BY client, agent ORDER BY event_time, event_id
    )) AS pause
    FROM events
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (
        PARTITION BY client, agent ORDER BY event_time, event_id
    ) AS session_no
    FROM steps
)
SELECT client AS client_address, agent AS device_agent,
    min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count, count(*) FILTER (failed) AS failure_count, form_factor
FROM numbered
GROUP BY client, agent, form_factor, session_no
