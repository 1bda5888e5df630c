SELECT index_name, count(*) AS record_count,
    count(*) FILTER (delay > 300) AS late_count, count(*) FILTER (delay < 0) AS early_count,
    avg(delay) AS mean_delay,
    list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
    list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM (SELECT index_name, index_time - request_second AS delay FROM access)
WHERE delay IS NOT NULL
GROUP BY index_name
