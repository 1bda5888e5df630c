SELECT user_agent, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS total_count,
    coalesce(any_value(answer.outcome), 'generic') AS outcome
FROM video_events LEFT JOIN answers ON agent = user_agent
WHERE user_agent <> ''
GROUP BY user_agent
QUALIFY count_estimate * 200 >= total_count
