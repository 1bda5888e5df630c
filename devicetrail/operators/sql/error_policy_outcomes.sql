WITH events AS (
    SELECT message_id, outcome = 'failed' AS failed,
        bool_or(outcome = 'failed') OVER (PARTITION BY message_id) AS message_failed,
        bool_or(outcome = 'failed') OVER () AS any_failed
    FROM message_events
)
SELECT policy, policy = 'fail' AND EXISTS (FROM events WHERE failed) AS aborted,
    count(message_id) AS event_count, count(DISTINCT message_id) AS message_count,
    count(*) FILTER (failed) AS failed_count
FROM (VALUES ('keep'), ('drop'), ('drop_message'), ('fail')) policies(policy)
LEFT JOIN events ON NOT CASE policy
    WHEN 'keep' THEN false WHEN 'drop' THEN failed WHEN 'drop_message' THEN message_failed
    ELSE any_failed
END
GROUP BY policy
