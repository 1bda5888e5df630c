WITH enriched AS (
    SELECT record_id, payload, if(outcome = 'failed', 'failure', 'success') AS route,
        map_concat(coalesce(attrs, MAP {}), if(
            outcome = 'failed',
            MAP {'failure.cause': lookup_error},
            coalesce(map(['device.' || name FOR name IN map_keys(caps)], map_values(caps)), MAP {})
        )) AS merged
    FROM (
        SELECT f.*, unnest(coalesce(answer, GENERIC_ANSWER))
        FROM flow_records f LEFT JOIN answers ON agent = nullif(attrs['http.headers.User-Agent'], '')
    )
)
SELECT record_id, route,
    merged['device.device_id'] AS device_id, merged['device.brand_name'] AS brand_name,
    merged['failure.cause'] AS failure_cause,
    cardinality(merged)::INT AS attr_count, octet_length(payload)::INT AS payload_bytes
FROM enriched
