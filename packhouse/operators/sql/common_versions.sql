SELECT version_id FROM environment_package WHERE env_id IN (1, 2)
GROUP BY version_id HAVING count(*) = 2
