SELECT min(env_name) AS env_name, count(*) AS total_packages
FROM environment_package JOIN user_environment USING (env_id)
GROUP BY lower(strip_accents(env_name))
