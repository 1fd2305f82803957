SELECT * FROM user_environment WHERE lower(strip_accents(env_name)) = 'data_science_base'
