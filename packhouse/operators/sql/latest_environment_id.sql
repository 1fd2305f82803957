SELECT max(env_id) AS env_id FROM user_environment
