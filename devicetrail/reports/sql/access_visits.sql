WITH steps AS (
    SELECT *, request_second - lag(request_second) OVER (
        PARTITION BY index_name, host, useragent ORDER BY request_second, record_id
    ) AS pause
    FROM access WHERE request_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (
        PARTITION BY index_name, host, useragent ORDER BY request_second, record_id
    ) AS visit_no
    FROM steps
)
SELECT first(record_id ORDER BY request_second, record_id) AS first_record_id,
    index_name, host, useragent,
    min(request_time) AS visit_start, max(request_time) AS visit_end, count(*) AS request_count,
    first(path ORDER BY request_second, record_id) AS entry_path,
    last(path ORDER BY request_second, record_id) AS exit_path,
    any_value(caps.form_factor) AS form_factor
FROM numbered
GROUP BY index_name, host, useragent, visit_no
