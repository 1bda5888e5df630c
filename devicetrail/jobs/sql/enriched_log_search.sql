SELECT sourcetype, envelope_source, caps.form_factor,
    count(*) AS record_count, count(DISTINCT host) AS host_count,
    count(*) FILTER (lower(caps.is_mobile) = 'true') AS mobile_count
FROM (
    SELECT 'enriched_access_combined' AS sourcetype, 'apache_test' AS envelope_source,
        host, outcome, caps
    FROM access
    UNION ALL SELECT 'mod_log_forensic', file_path, host, outcome, caps FROM forensic
)
WHERE outcome <> 'failed'
GROUP BY ALL
