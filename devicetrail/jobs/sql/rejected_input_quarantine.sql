SELECT input_kind, source_name, source_position,
    if(raw_text <> '', 'bad_format', 'blank') AS reason, raw_text
FROM (
    SELECT 'access', index_name, record_id, raw_line
    FROM access_log ANTI JOIN access USING (record_id)
    UNION ALL
    SELECT 'forensic', file_path, byte_offset, line
    FROM forensic_lines WHERE line NOT LIKE '-%' AND NOT contains(line, '|')
    UNION ALL
    SELECT 'message', '', message_id, message_text
    FROM event_messages ANTI JOIN json_arrays ON origin = 'message' AND origin_id = message_id
) rejected(input_kind, source_name, source_position, raw_text)
