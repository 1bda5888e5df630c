SELECT brand_name, count(*) AS request_count, count(*) / sum(count(*)) OVER () AS request_share
FROM (SELECT caps.brand_name FROM message_events)
GROUP BY brand_name
