SELECT request_id,
    translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS header_name,
    arg_max_null(value, place) AS header_value, count(*)::INT AS times_sent
FROM request_entries
GROUP BY ALL
