SELECT mapping_id, 'lock_id' AS column_name, 'not_null' AS rule FROM lock_user_mapping WHERE lock_id IS NULL
UNION ALL SELECT mapping_id, 'user_id', 'not_null' FROM lock_user_mapping WHERE user_id IS NULL
UNION ALL SELECT mapping_id, 'fcm_id', 'too_long' FROM lock_user_mapping WHERE length(fcm_id) > 255
