WITH as_text AS (
    SELECT DISTINCT event_id, outcome, caps.device_id, caps.is_smartphone, caps.is_mobile,
        caps.is_phone, caps.is_tablet, caps.is_robot, caps.resolution_height, caps.resolution_width
    FROM (
        SELECT event_id, unnest(coalesce(answer, GENERIC_ANSWER))
        FROM video_events LEFT JOIN answers ON agent = user_agent
    )
),
typed AS (
    SELECT event_id, outcome, device_id,
        MAP {'true': true, 'false': false}[lower(COLUMNS('^is_.*'))] AS '\0',
        nullif(regexp_extract(COLUMNS('^resolution_.*'), '^[0-9]{1,9}$'), '')::INT AS '\0'
    FROM as_text
)
SELECT *, coalesce(is_smartphone OR is_mobile OR (is_phone AND NOT is_tablet), false) AS is_handset
FROM typed
