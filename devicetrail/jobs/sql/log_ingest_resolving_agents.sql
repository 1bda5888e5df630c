WITH learned AS (
    SELECT agent, first_kind,
        CASE WHEN rule_priority IS NULL THEN (GENERIC_ANSWER).caps ELSE capabilities END AS by_rule
    FROM (
        SELECT agent, min(input_kind) AS first_kind
        FROM log_records WHERE outcome = 'generic' AND agent IS NOT NULL GROUP BY agent
    )
    LEFT JOIN detection_rules ON try(regexp_matches(agent, agent_pattern))
    QUALIFY row_number() OVER (PARTITION BY agent ORDER BY rule_priority) = 1
)
SELECT input_kind, source_name, source_position,
    if(outcome = 'matched', 'catalog', first_kind) AS answer_origin,
    device.device_id, device.brand_name, device.complete_device_name, device.device_os,
    device.device_os_version, device.form_factor, device.is_mobile, device.is_tablet
FROM (
    SELECT *, if(first_kind IS NULL, caps, by_rule) AS device
    FROM log_records LEFT JOIN learned USING (agent)
)
