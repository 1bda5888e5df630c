SELECT row_number() OVER (ORDER BY count(*) DESC, agent)::INT AS backlog_rank,
    agent AS user_agent, outcome,
    count(*) FILTER (in_video) AS video_count, count(*) FILTER (NOT in_video) AS access_count
FROM (
    SELECT agent, outcome, true AS in_video FROM videos
    UNION ALL SELECT useragent, outcome, false FROM access
)
WHERE agent NOT IN ('', '-') AND outcome <> 'matched'
GROUP BY agent, outcome
QUALIFY backlog_rank <= 100
