WITH agents AS (SELECT DISTINCT agent FROM video_agents WHERE agent IS NOT NULL),
winners AS (
    SELECT agent, rule_priority,
        CASE WHEN rule_priority IS NULL THEN (GENERIC_ANSWER).caps ELSE capabilities END
            AS caps
    FROM agents LEFT JOIN detection_rules ON try(regexp_matches(agent, agent_pattern))
    QUALIFY row_number() OVER (PARTITION BY agent ORDER BY rule_priority) = 1
)
SELECT agent AS user_agent, rule_priority, caps.device_id, caps.brand_name, caps.model_name,
    caps.device_os, caps.form_factor
FROM winners
