WITH
-- A lookup gives outcome, lookup_error and caps: the catalog's answer, or else the generic one.
answers AS (
    SELECT user_agent AS agent,
        CASE WHEN lookup_error <> ''
            THEN {outcome: 'failed', lookup_error: lookup_error, caps: NULL}
            ELSE {outcome: 'matched', lookup_error: NULL, caps: capabilities}
        END AS answer
    FROM agent_catalog
),
sound_catalog AS (SELECT * FROM agent_catalog WHERE coalesce(lookup_error, '') = ''),
latest_updates AS (
    SELECT * FROM catalog_updates
    WHERE user_agent IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_agent ORDER BY resolved_at DESC, update_id DESC
    ) = 1
),

-- Playback events, with their agent, addresses and device.
video_agents AS (
    SELECT *,
        coalesce(
            nullif(x_operamini_phone_ua, ''), nullif(x_ucbrowser_device_ua, ''),
            nullif(user_agent, '')
        ) AS agent,
        [trim(a, ' ') FOR a IN string_split(x_forwarded_for, ',')
            IF trim(a, ' ') NOT IN ('', 'unknown')] AS addresses,
        addresses[1] AS client,
        epoch_us(received_at) - epoch_us(event_time) <= 300000000 AS on_time,
        coalesce(event_name = 'VIDEO_FAILURE', false) AS failed
    FROM video_events
),
videos AS (
    SELECT v.*, unnest(coalesce(answer, GENERIC_ANSWER))
    FROM video_agents v LEFT JOIN answers USING (agent)
),

-- The events of messages and of array files, and their keys.
json_texts AS (
    SELECT 'message' AS origin, message_id AS origin_id, received_at, message_text AS text
    FROM event_messages
    UNION ALL
    SELECT 'file', file_id, NULL, file_text FROM event_files WHERE file_layout = 'array'
),
json_arrays AS (
    SELECT origin, origin_id, received_at, try(json_extract(body, '$[*]')) AS objects
    FROM (SELECT *, regexp_replace(text, '^\x{FEFF}', '') AS body FROM json_texts)
    WHERE try(json_type(body)) = 'ARRAY'
        AND len([t FOR t IN try(json_type(body, '$[*]')) IF t <> 'OBJECT']) = 0
        -- DuckDB lets a trailing comma and NaN pass, which JSON does not.
        AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]|(?i)nan|inf'
        )
),
json_events AS (
    SELECT origin, origin_id, received_at,
        generate_subscripts(objects, 1)::INT AS event_no, unnest(objects) AS object
    FROM json_arrays
),
json_entries AS (
    SELECT origin, origin_id, received_at, event_no,
        generate_subscripts(json_keys(object), 1) AS place,
        unnest(json_keys(object)) AS name,
        unnest(json_extract_string(object, '$.*')) AS value
    FROM json_events
),
json_fields AS (
    SELECT origin, origin_id, received_at, event_no, name, arg_max_null(value, place) AS value
    FROM json_entries GROUP BY ALL
),
typed_events AS (
    SELECT e.origin, e.origin_id, e.received_at, e.event_no, fields,
        coalesce(
            nullif(fields['X-Operamini-Phone-Ua'], ''), nullif(fields['X-Ucbrowser-Device-Ua'], ''),
            nullif(fields['User-Agent'], '')
        ) AS agent
    FROM json_events e
    LEFT JOIN (
        SELECT origin, origin_id, event_no, map_from_entries(list((name, value))) AS fields
        FROM json_fields GROUP BY ALL
    ) USING (origin, origin_id, event_no)
),

-- Forensic lines, and the headers of the request lines.
forensic_lines AS (
    SELECT file_path, byte_offset, regexp_replace(raw_line, '\r$', '') AS line,
        row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS line_no,
        count(*) OVER (PARTITION BY file_path) AS line_count
    FROM forensic_log
),
forensic_requests AS (
    SELECT *, string_split(line, '|') AS pieces
    FROM forensic_lines WHERE line NOT LIKE '-%' AND contains(line, '|')
),
forensic_entries AS (
    SELECT file_path, byte_offset, place,
        split_part(piece, ':', 1) AS name, piece[instr(piece, ':') + 1:] AS value
    FROM (
        SELECT file_path, byte_offset, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
        FROM forensic_requests
    )
    WHERE place > 2 AND contains(piece, ':')
),

request_entries AS (
    SELECT request_id, place, header.header_name AS name, header.header_value AS value
    FROM (
        SELECT request_id, generate_subscripts(headers, 1) AS place, unnest(headers) AS header
        FROM http_requests
    )
    WHERE header.header_name IS NOT NULL
),

-- The non-empty device headers of requests, forensic lines and message events, and the best of them.
device_header_ranks(rank, header) AS (
    VALUES (1, 'device-stock-ua'), (2, 'x-operamini-phone-ua'), (3, 'x-ucbrowser-device-ua'),
        (4, 'user-agent')
),
device_headers AS (
    SELECT kind, source, id, event_no, rank, header, arg_max_null(value, place) AS agent
    FROM (
        SELECT 'request' AS kind, '' AS source, request_id AS id, 0 AS event_no, place, name, value
        FROM request_entries
        UNION ALL
        SELECT 'forensic', file_path, byte_offset, 0, place, name, value FROM forensic_entries
        UNION ALL
        SELECT origin, '', origin_id, event_no, place, name, value FROM json_entries
    )
    JOIN device_header_ranks ON lower(name) = header AND strlen(name) = length(name)
    GROUP BY ALL HAVING agent <> ''
),
open_agents AS (
    SELECT * FROM device_headers
    QUALIFY rank = min(rank) OVER (PARTITION BY kind, source, id, event_no)
),
requests AS (
    SELECT request_id, header, o.agent, unnest(coalesce(answer, GENERIC_ANSWER))
    FROM http_requests
    LEFT JOIN open_agents o ON kind = 'request' AND id = request_id
    LEFT JOIN answers USING (agent)
),
message_events AS (
    SELECT origin_id AS message_id, e.event_no, received_at, o.agent,
        unnest(coalesce(answer, GENERIC_ANSWER))
    FROM json_events e
    LEFT JOIN open_agents o ON kind = origin AND id = origin_id AND o.event_no = e.event_no
    LEFT JOIN answers USING (agent)
    WHERE origin = 'message'
),
forensic AS (
    SELECT file_path, byte_offset, line_no, line_count, o.agent,
        pieces[1] AS forensic_id, pieces[2] AS request, coalesce(host, '-') AS host, useragent,
        coalesce(header_count, 0)::INT AS header_count, unnest(coalesce(answer, GENERIC_ANSWER))
    FROM forensic_requests
    LEFT JOIN (
        SELECT file_path, byte_offset, count(DISTINCT name) AS header_count,
            arg_max(value, place) FILTER (name = 'Host') AS host,
            arg_max(value, place) FILTER (name = 'User-Agent') AS useragent
        FROM forensic_entries GROUP BY ALL
    ) USING (file_path, byte_offset)
    LEFT JOIN open_agents o ON kind = 'forensic' AND source = file_path AND id = byte_offset
    LEFT JOIN answers USING (agent)
),

-- Flow records, looked up by the headers under the usual prefix.
flow_attributes AS (
    SELECT record_id, unnest(map_entries(attrs), recursive := true) FROM flow_records
),
flow_agents AS (
    SELECT record_id, arg_min(value, rank) AS agent
    FROM (
        SELECT * FROM flow_attributes
        JOIN device_header_ranks ON contains(
            translate(key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), header
        )
        WHERE starts_with(key, 'http.headers.')
        QUALIFY row_number() OVER (PARTITION BY record_id, rank ORDER BY length(key), key) = 1
    )
    WHERE value <> ''
    GROUP BY record_id
),
flows AS (
    SELECT record_id, entered_at, unnest(coalesce(answer, GENERIC_ANSWER))
    FROM flow_records LEFT JOIN flow_agents USING (record_id) LEFT JOIN answers USING (agent)
),

typed_records AS (
    SELECT record_id,
        nullif(COLUMNS('^(device|complete|brand|model|form)_.*'), '') AS '\0',
        MAP {'true': true, 'false': false}[lower(COLUMNS('^is_.*'))] AS '\0',
        nullif(regexp_extract(COLUMNS('^resolution_.*'), '^[0-9]{1,9}$'), '')::INT AS '\0'
    FROM capability_records
),

-- The well-formed access lines.
access_fields AS (
    SELECT record_id, index_name, index_time, unnest(regexp_extract(
        raw_line,
        replace(replace(
            '^(\S+)\s+\S+\s+(\S+)\s+\[(.+)\]\s+"(.*?)"\s+([0-9]+)\s+(\S+)\s+"(.*?)"\s+"(.*?)"\s*$',
            '\s', '[[:space:]]'), '\S', '[^[:space:]]'),
        ['host', 'remote_user', 'log_time', 'request', 'status', 'response_size', 'referrer',
            'useragent']
    ))
    FROM access_log
),
access AS (
    SELECT f.*,
        CASE WHEN regexp_full_match(log_time, '\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d{4}')
            THEN try_strptime(log_time, '%d/%b/%Y:%H:%M:%S %z')
        END AS request_time,
        epoch(request_time)::BIGINT AS request_second,
        CASE WHEN regexp_full_match(response_size, '[0-9]{1,18}')
            THEN response_size::BIGINT
        END AS bytes,
        string_split(request, ' ')[2] AS target,
        string_split(target, '?')[1] AS path,
        unnest(coalesce(answer, GENERIC_ANSWER))
    FROM access_fields f LEFT JOIN answers ON agent = useragent
    WHERE host <> ''
),

-- The lines of both logs that become stored records.
log_records AS (
    SELECT 'access' AS input_kind, index_name AS source_name, record_id AS source_position,
        useragent AS agent, host, request, outcome, caps
    FROM access WHERE outcome <> 'failed'
    UNION ALL
    SELECT 'forensic', file_path, line_no, agent, host, request, outcome, caps
    FROM forensic WHERE outcome <> 'failed'
)
