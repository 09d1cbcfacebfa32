SELECT user_id, 'user_id' AS column_name, 'not_null' AS rule FROM users WHERE user_id IS NULL
UNION ALL SELECT user_id, 'name', 'too_long' FROM users WHERE length(name) > 255
UNION ALL SELECT user_id, 'email', 'too_long' FROM users WHERE length(email) > 255
