WITH merged AS (
    SELECT user_agent, update_id,
        CASE
            WHEN stored.user_agent IS NULL THEN 'inserted'
            WHEN update_id IS NULL THEN 'unchanged'
            WHEN coalesce(stored.lookup_error, '') <> coalesce(latest.lookup_error, '')
                OR list_sort(coalesce(map_entries(stored.capabilities), []))
                    IS DISTINCT FROM list_sort(coalesce(map_entries(latest.capabilities), []))
                THEN 'updated'
            ELSE 'unchanged'
        END AS change_kind,
        if(update_id IS NULL, stored.capabilities, latest.capabilities) AS caps,
        if(update_id IS NULL, stored.lookup_error, latest.lookup_error) AS error
    FROM agent_catalog stored FULL JOIN latest_updates latest USING (user_agent)
)
SELECT user_agent, update_id, change_kind, caps.device_id, caps.brand_name,
    coalesce(cardinality(caps), 0)::INT AS capability_count, nullif(error, '') AS lookup_error
FROM merged
