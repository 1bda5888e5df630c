WITH checks AS (
    SELECT 'missing' AS problem, unnest([
        'device_id', 'brand_name', 'complete_device_name', 'device_os', 'device_os_version',
        'form_factor', 'is_mobile', 'is_tablet'
    ]) AS capability_name
    UNION ALL SELECT 'empty_id', 'device_id'
    UNION ALL
    SELECT 'bad_flag', unnest(['is_smartphone', 'is_mobile', 'is_phone', 'is_tablet', 'is_robot'])
    UNION ALL SELECT 'bad_resolution', unnest(['resolution_height', 'resolution_width'])
)
SELECT user_agent, problem, capability_name, capabilities[capability_name] AS bad_value
FROM sound_catalog, checks
WHERE cardinality(capabilities) > 0 AND CASE problem
    WHEN 'missing' THEN bad_value IS NULL
    WHEN 'empty_id' THEN bad_value = ''
    WHEN 'bad_flag' THEN lower(bad_value) NOT IN ('true', 'false')
    ELSE NOT regexp_full_match(bad_value, '[0-9]{1,9}')
END
UNION ALL
SELECT user_agent, 'no_answer', '', NULL
FROM sound_catalog WHERE coalesce(cardinality(capabilities), 0) = 0
