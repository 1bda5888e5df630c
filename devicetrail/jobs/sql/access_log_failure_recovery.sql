SELECT record_id, index_name, useragent, by_rule.device_id, by_rule.form_factor
FROM (
    SELECT record_id, index_name, useragent,
        CASE WHEN rule_priority IS NULL THEN (GENERIC_ANSWER).caps ELSE capabilities END AS by_rule
    FROM (FROM access WHERE outcome = 'failed')
    LEFT JOIN detection_rules ON try(regexp_matches(useragent, agent_pattern))
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY rule_priority) = 1
)
