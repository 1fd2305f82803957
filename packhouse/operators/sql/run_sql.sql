WITH keyed AS (SELECT *, lower(strip_accents(env_name)) AS name_key FROM user_environment),
totals AS (
    SELECT name_key, count(*) AS total_packages
    FROM environment_package JOIN keyed USING (env_id) GROUP BY ALL
)
SELECT env_id, env_name, username, total_packages
FROM keyed JOIN totals USING (name_key) JOIN app_user USING (user_id)
WHERE created_at >= DATE '2025-07-01' AND total_packages >= 20 AND name_key <> 'team''s env'
