SELECT input_kind, source_name, source_position, host, request, caps.device_id, caps.brand_name,
    caps.model_name, caps.is_robot, caps.resolution_width, NULL::VARCHAR AS is_tablet
FROM log_records
