SELECT env_id, count(*) AS installed_count FROM environment_package GROUP BY ALL
