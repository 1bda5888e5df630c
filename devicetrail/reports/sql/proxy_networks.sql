WITH RECURSIVE links AS (
    SELECT DISTINCT a, b
    FROM (SELECT DISTINCT addresses FROM video_agents), unnest(addresses) x(a), unnest(addresses) y(b)
    WHERE a <> b
),
networks(address, network_id) USING KEY (address) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.network_id)
    FROM networks changed JOIN links ON a = changed.address
    JOIN recurring.networks known ON known.address = b AND changed.network_id < known.network_id
    GROUP BY b
)
SELECT network_id, count(DISTINCT address) AS address_count, count(event_id) AS event_count,
    count(DISTINCT nullif(caps.device_id, '')) FILTER (outcome = 'matched') AS device_count
FROM networks LEFT JOIN videos ON client = address
GROUP BY network_id
