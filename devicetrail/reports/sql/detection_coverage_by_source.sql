SELECT source_table, outcome, count(*) AS request_count, count(DISTINCT agent) AS agent_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS request_share
FROM (
    SELECT 'video_events' AS source_table, agent, outcome FROM videos
    UNION ALL SELECT 'http_requests', agent, outcome FROM requests
    UNION ALL SELECT 'event_messages', agent, outcome FROM message_events
    UNION ALL SELECT 'access_log', useragent, outcome FROM access
    UNION ALL SELECT 'forensic_log', agent, outcome FROM forensic
)
GROUP BY source_table, outcome
