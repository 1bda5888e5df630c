WITH agents AS (SELECT DISTINCT agent FROM videos WHERE agent IS NOT NULL AND outcome = 'generic'),
beginnings AS (
    SELECT agent, unnest(range(20, length(agent) + 1))::INT AS prefix_length FROM agents
),
known_beginnings AS (
    SELECT left(user_agent, cut) AS beginning, min(user_agent) AS matched_agent
    FROM (SELECT user_agent, unnest(range(20, length(user_agent) + 1)) AS cut FROM sound_catalog)
    GROUP BY ALL
),
best AS (
    SELECT * FROM beginnings JOIN known_beginnings ON beginning = left(agent, prefix_length)
    QUALIFY prefix_length = max(prefix_length) OVER (PARTITION BY agent)
)
SELECT agent AS user_agent, prefix_length, matched_agent, capabilities['device_id'] AS device_id
FROM agents LEFT JOIN best USING (agent) LEFT JOIN sound_catalog c ON c.user_agent = matched_agent
