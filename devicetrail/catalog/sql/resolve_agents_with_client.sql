SELECT DISTINCT user_agent,
    if(readable, split_part(user_agent, '/', 1), NULL) AS product,
    if(readable, regexp_extract(user_agent, '\(([^)]*)\)', 1), NULL) AS platform,
    if(readable, NULL, 'Detection failed') AS lookup_error
FROM (SELECT user_agent, regexp_matches(user_agent, '\([^)]*\)') AS readable FROM video_events)
WHERE user_agent IS NOT NULL
