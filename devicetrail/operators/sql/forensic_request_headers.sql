SELECT file_path, byte_offset, pieces[1] AS forensic_id, pieces[2] AS request,
    name AS header_name, arg_max(value, place) AS header_value
FROM forensic_entries JOIN forensic_requests USING (file_path, byte_offset)
GROUP BY ALL
