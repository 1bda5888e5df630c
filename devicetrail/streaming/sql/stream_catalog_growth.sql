WITH agents AS (
    SELECT agent, min(received_at) AS first_seen, count(*) AS event_count
    FROM message_events WHERE agent IS NOT NULL AND outcome = 'generic'
    GROUP BY agent
),
winners AS (
    SELECT agents.*,
        CASE WHEN rule_priority IS NULL THEN (GENERIC_ANSWER).caps ELSE capabilities END
            AS caps
    FROM agents LEFT JOIN detection_rules ON try(regexp_matches(agent, agent_pattern))
    QUALIFY row_number() OVER (PARTITION BY agent ORDER BY rule_priority) = 1
)
SELECT agent AS user_agent, caps.device_id, caps.form_factor, first_seen, event_count FROM winners
