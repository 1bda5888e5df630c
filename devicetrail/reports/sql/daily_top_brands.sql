WITH events AS (
    SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_day, caps.brand_name, caps.model_name
    FROM videos WHERE event_time IS NOT NULL
),
brands AS (
    SELECT event_day, brand_name, count(*) AS event_count
    FROM events WHERE brand_name <> '' GROUP BY ALL
)
SELECT event_day,
    row_number() OVER (PARTITION BY event_day ORDER BY event_count DESC, brand_name)::INT
        AS brand_rank,
    brand_name, event_count,
    event_count / (SELECT count(*) FROM events e WHERE e.event_day = b.event_day) AS day_share,
    (
        SELECT model_name FROM events e
        WHERE e.event_day = b.event_day AND e.brand_name = b.brand_name AND model_name <> ''
        GROUP BY model_name ORDER BY count(*) DESC, model_name LIMIT 1
    ) AS top_model
FROM brands b
QUALIFY brand_rank <= 5
