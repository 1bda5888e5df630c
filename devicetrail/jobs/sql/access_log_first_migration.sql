SELECT record_id, index_name, host, remote_user, log_time, request, status, response_size, referrer,
    useragent, caps.device_id, caps.brand_name, caps.complete_device_name, caps.device_os,
    caps.device_os_version, caps.form_factor, caps.is_mobile, caps.is_tablet,
    'apache_test' AS envelope_source, 'enriched_access_combined' AS sourcetype
FROM access WHERE outcome <> 'failed'
