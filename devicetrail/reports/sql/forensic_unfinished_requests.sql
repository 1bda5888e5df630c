SELECT file_path, byte_offset, forensic_id, request, host, caps.device_id, caps.form_factor
FROM forensic
WHERE regexp_replace(forensic_id, '^\+', '')
    NOT IN (SELECT line[2:] FROM forensic_lines WHERE line LIKE '-%')
