SELECT event_id, update_id, outcome, caps.device_id, caps.brand_name, caps.form_factor
FROM (
    SELECT event_id, update_id,
        CASE WHEN update_id IS NULL THEN v.outcome WHEN u.lookup_error <> '' THEN 'failed'
            ELSE 'matched'
        END AS outcome,
        CASE WHEN update_id IS NULL THEN v.caps WHEN u.lookup_error <> '' THEN NULL
            ELSE u.capabilities
        END AS caps
    FROM videos v LEFT JOIN catalog_updates u ON u.user_agent = agent AND resolved_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY resolved_at DESC, update_id DESC) = 1
)
