SELECT coalesce(kind, 'none') AS source_kind, source_name, saved_position,
    max(place) AS end_position,
    count(*) FILTER (place > coalesce(saved_position, 0)) AS pending_count,
    CASE
        WHEN kind IS NULL THEN 'vanished'
        WHEN saved_position IS NULL THEN 'new'
        WHEN saved_position > end_position THEN 'ahead'
        WHEN saved_position < end_position THEN 'behind'
        ELSE 'current'
    END AS progress_state
FROM (
    SELECT * FROM (
        SELECT 'index' AS kind, index_name AS source_name, index_time AS place FROM access_log
        UNION ALL SELECT 'file', file_path, line_no FROM forensic_lines
    )
    FULL JOIN ingest_progress USING (source_name)
)
GROUP BY kind, source_name, saved_position
