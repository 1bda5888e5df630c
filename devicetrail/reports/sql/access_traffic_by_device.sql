SELECT index_name, (request_time AT TIME ZONE 'UTC')::DATE AS request_day, caps.form_factor,
    count(*) AS request_count, count(DISTINCT host) AS host_count,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    count(*) FILTER (status LIKE '4__') AS client_errors,
    count(*) FILTER (status LIKE '5__') AS server_errors
FROM access
GROUP BY ALL
