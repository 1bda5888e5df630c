SELECT request_id, header AS agent_header, agent AS device_agent, outcome, caps.device_id,
    caps.complete_device_name AS device_name, caps.brand_name AS device_make,
    caps.model_name AS device_model, caps.form_factor AS device_form_factor,
    nullif(concat_ws(' ', nullif(caps.device_os, ''), nullif(caps.device_os_version, '')), '')
        AS device_os_label
FROM requests
