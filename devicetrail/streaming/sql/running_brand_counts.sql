WITH messages AS (
    SELECT origin_id AS message_id, received_at,
        to_timestamp(floor(epoch(received_at) / 30) * 30) AS batch_start
    FROM json_arrays WHERE origin = 'message'
),
events AS (
    SELECT messages.*, unnest(coalesce(answer, GENERIC_ANSWER))
    FROM messages JOIN typed_events ON origin = 'message' AND origin_id = message_id
    LEFT JOIN answers USING (agent)
)
SELECT batch_start, m.message_id, caps.brand_name, count(*) AS running_count
FROM messages m JOIN events e USING (batch_start)
WHERE (e.received_at, e.message_id) <= (m.received_at, m.message_id)
GROUP BY ALL
