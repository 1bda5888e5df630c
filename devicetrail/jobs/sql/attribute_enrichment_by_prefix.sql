WITH added AS (
    SELECT record_id, unnest(map_entries(if(
        outcome = 'failed',
        MAP {'failure.cause': lookup_error},
        map(['device.' || name FOR name IN map_keys(caps)], map_values(caps))
    )), recursive := true)
    FROM flows
)
SELECT record_id, if(outcome = 'failed', 'failure', 'success') AS route,
    key AS attr_name, value AS attr_value
FROM (
    SELECT * FROM added
    UNION ALL SELECT * FROM flow_attributes ANTI JOIN added USING (record_id, key)
)
JOIN flows USING (record_id)
