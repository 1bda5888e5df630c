WITH chosen_agents AS (
    SELECT header_choice, request_id, (
        SELECT arg_min(agent, rank) FROM device_headers
        WHERE kind = 'request' AND id = request_id AND rank >= first_rank
    ) AS agent
    FROM http_requests,
        (VALUES ('long_list', 2), ('short_list', 3), ('user_agent_only', 4))
            choices(header_choice, first_rank)
),
chosen AS (
    SELECT header_choice, request_id, (coalesce(answer, GENERIC_ANSWER)).caps AS chosen_caps
    FROM chosen_agents LEFT JOIN answers USING (agent)
)
SELECT header_choice,
    caps.form_factor AS full_form_factor, chosen_caps.form_factor AS chosen_form_factor,
    count(*) AS request_count,
    count(*) FILTER (caps.device_id IS DISTINCT FROM chosen_caps.device_id) AS changed_count
FROM chosen JOIN requests USING (request_id)
GROUP BY ALL
