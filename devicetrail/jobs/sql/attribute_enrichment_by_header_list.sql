WITH listed(rank, header) AS (
    VALUES (1, 'X-Original-User-Agent'), (2, 'X-UCBrowser-Device-UA'), (3, 'X-OperaMini-Phone-UA'),
        (4, 'User-Agent')
),
decided AS (
    SELECT record_id, arg_min(header, rank) AS agent_header, arg_min(value, rank) AS agent
    FROM (
        SELECT * FROM flow_attributes
        JOIN listed ON contains(
            translate(key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), lower(header)
        )
        WHERE starts_with(key, 'http.headers.')
        QUALIFY row_number() OVER (PARTITION BY record_id, rank ORDER BY length(key), key) = 1
    )
    WHERE value <> ''
    GROUP BY record_id
)
SELECT record_id, agent_header, agent AS device_agent,
    if(outcome = 'failed', 'failure', 'success') AS route, lookup_error AS failure_cause,
    caps.device_id, caps.brand_name, caps.form_factor
FROM (
    SELECT record_id, agent_header, agent, unnest(coalesce(answer, GENERIC_ANSWER))
    FROM flow_records LEFT JOIN decided USING (record_id) LEFT JOIN answers USING (agent)
)
