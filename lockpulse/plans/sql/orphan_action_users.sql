SELECT c.id, c.user_id
FROM battery_check_actions c
WHERE c.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
