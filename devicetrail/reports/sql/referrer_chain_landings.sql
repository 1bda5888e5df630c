WITH RECURSIVE lines AS (
    SELECT *, nullif(regexp_extract(referrer, '://[^/]*(/.*)', 1), '') AS referring_target
    FROM access WHERE request_time IS NOT NULL
),
parents AS (
    SELECT child.record_id, arg_max(p.record_id, (p.request_second, p.record_id)) AS parent_id
    FROM lines child JOIN lines p USING (index_name, host, useragent)
    WHERE p.target = child.referring_target AND p.request_second >= child.request_second - 1800
        AND (p.request_second, p.record_id) < (child.request_second, child.record_id)
    GROUP BY child.record_id
),
chains(record_id, landing_record_id, landing_referrer, chain_depth) AS (
    SELECT record_id, record_id, referrer, 0 FROM lines ANTI JOIN parents USING (record_id)
    UNION ALL
    SELECT parents.record_id, landing_record_id, landing_referrer, chain_depth + 1
    FROM chains JOIN parents ON parent_id = chains.record_id
)
SELECT chains.*, caps.form_factor FROM chains JOIN lines USING (record_id)
