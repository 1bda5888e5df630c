SELECT origin, origin_id, event_no, name AS field_name, value AS field_value FROM json_fields
