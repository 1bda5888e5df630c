SELECT form_factor,
    row_number() OVER (PARTITION BY form_factor ORDER BY count(*) DESC, path)::INT AS path_rank,
    path AS request_path, count(*) AS request_count,
    count(*) / sum(count(*)) OVER (PARTITION BY path) AS path_share
FROM (SELECT caps.form_factor, path FROM access WHERE path <> '')
GROUP BY form_factor, path
QUALIFY path_rank <= 10
