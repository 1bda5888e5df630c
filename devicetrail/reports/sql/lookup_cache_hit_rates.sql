WITH agents AS (
    SELECT count(*) AS events, row_number() OVER (ORDER BY count(*) DESC) AS place
    FROM video_agents WHERE agent IS NOT NULL
    GROUP BY agent
)
SELECT cache_size, count(*) FILTER (place <= cache_size) AS cached_agents,
    sum(events)::BIGINT AS lookup_count,
    (sum(events - 1) FILTER (place <= cache_size))::BIGINT AS hit_count,
    hit_count / lookup_count AS hit_rate
FROM (SELECT *, unnest([100, 1000, 20000, 100000, 200000]) AS cache_size FROM agents)
GROUP BY cache_size
