SELECT device_os,
    row_number() OVER (PARTITION BY device_os ORDER BY count(*) DESC, height, width)::INT
        AS size_rank,
    height AS resolution_height, width AS resolution_width, count(*) AS record_count
FROM (
    SELECT *, nullif(regexp_extract(COLUMNS('resolution_(.*)'), '^[0-9]{1,9}$'), '')::INT AS '\1'
    FROM capability_records
)
WHERE device_os <> '' AND height IS NOT NULL AND width IS NOT NULL AND lower(is_tablet) = 'false'
    AND 'true' IN (lower(is_smartphone), lower(is_mobile), lower(is_phone))
GROUP BY device_os, height, width
QUALIFY size_rank <= 5
