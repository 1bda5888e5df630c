SELECT request_id, name AS header_name, arg_max_null(value, place) AS header_value,
    name IN ('Accept', 'User-Agent', 'X-Ucbrowser-Ua', 'X-Ucbrowser-Device-Ua') AS in_short_list
FROM request_entries
WHERE in_short_list OR name IN (
    'X-Forwarded-For', 'Accept-Charset', 'Accept-Encoding', 'X-Operamini-Features',
    'X-Operamini-Phone', 'X-Operamini-Phone-Ua'
)
GROUP BY ALL
