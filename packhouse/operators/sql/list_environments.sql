SELECT env_id, env_name, row_number() OVER (ORDER BY env_id) AS row_no FROM user_environment
