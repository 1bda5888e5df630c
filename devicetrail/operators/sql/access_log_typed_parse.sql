SELECT record_id, host, remote_user, request_time, request,
    CASE WHEN length(status) <= 9 THEN status::INT END AS status,
    bytes AS response_bytes, referrer, useragent
FROM access
