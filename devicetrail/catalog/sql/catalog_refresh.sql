WITH agents AS (SELECT DISTINCT agent FROM videos WHERE agent IS NOT NULL AND outcome = 'generic'),
refreshed AS (
    SELECT user_agent, false AS is_new, capabilities AS caps, lookup_error FROM agent_catalog
    UNION ALL
    SELECT agent, true,
        CASE WHEN rule_priority IS NULL THEN (GENERIC_ANSWER).caps ELSE capabilities END,
        NULL
    FROM agents LEFT JOIN detection_rules ON try(regexp_matches(agent, agent_pattern))
    QUALIFY row_number() OVER (PARTITION BY agent ORDER BY rule_priority) = 1
)
SELECT user_agent, is_new, caps.device_id, caps.brand_name, caps.form_factor, lookup_error
FROM refreshed
