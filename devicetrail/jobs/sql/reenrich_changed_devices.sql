SELECT DISTINCT event_id,
    caps.device_id AS old_device_id, caps.brand_name AS old_brand_name,
    caps.form_factor AS old_form_factor,
    fresh.device_id AS new_device_id, fresh.brand_name AS new_brand_name,
    fresh.form_factor AS new_form_factor
FROM videos
JOIN (
    SELECT user_agent AS agent, if(lookup_error <> '', NULL, capabilities) AS fresh
    FROM latest_updates
) USING (agent)
WHERE (old_device_id, old_brand_name, old_form_factor)
    IS DISTINCT FROM (new_device_id, new_brand_name, new_form_factor)
