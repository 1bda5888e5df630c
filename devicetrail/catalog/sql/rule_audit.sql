WITH matches AS (
    SELECT rule_priority, rule_priority = min(rule_priority) OVER (PARTITION BY user_agent) AS won,
        c.capabilities['device_id'] IS DISTINCT FROM r.capabilities['device_id'] AS differs
    FROM sound_catalog c JOIN detection_rules r ON try(regexp_matches(user_agent, agent_pattern))
)
SELECT rule_priority, count(won) AS matched_agents, count(*) FILTER (won) AS won_agents,
    count(*) FILTER (won AND differs) AS wrong_agents,
    CASE
        WHEN try(regexp_matches('', agent_pattern)) IS NULL THEN 'invalid'
        WHEN matched_agents = 0 THEN 'unused'
        WHEN won_agents = 0 THEN 'shadowed'
        ELSE 'active'
    END AS verdict
FROM detection_rules LEFT JOIN matches USING (rule_priority)
GROUP BY rule_priority, agent_pattern
