SELECT origin_id AS message_id, event_no, fields['User-Agent'] AS user_agent,
    fields['Event'] AS event_name, coalesce(fields['Video-id'], fields['Video_id']) AS video_id,
    caps.complete_device_name AS device_name, caps.brand_name AS device_make,
    caps.model_name AS device_model, caps.form_factor AS device_form_factor,
    nullif(concat_ws(' ', nullif(caps.device_os, ''), nullif(caps.device_os_version, '')), '')
        AS device_os_label
FROM (
    SELECT e.*, unnest(coalesce(answer, GENERIC_ANSWER))
    FROM typed_events e LEFT JOIN answers USING (agent) WHERE origin = 'message'
)
