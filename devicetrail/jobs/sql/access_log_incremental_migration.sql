SELECT record_id, index_name, index_time, host, request, status, useragent,
    caps.device_id, caps.brand_name, caps.complete_device_name, caps.device_os,
    caps.device_os_version, caps.form_factor, caps.is_mobile, caps.is_tablet,
    max(index_time) OVER (PARTITION BY index_name) AS new_position
FROM access LEFT JOIN ingest_progress ON source_name = index_name
WHERE outcome <> 'failed' AND index_time > coalesce(saved_position, 0)
    AND index_time < (SELECT max(index_time) - 300 FROM access_log)
