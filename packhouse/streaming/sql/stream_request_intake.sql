SELECT DISTINCT seq, ts::date AS request_date,
       CASE WHEN env_id IS NULL OR version_id IS NULL OR op IS NULL THEN 'NOT_NULL'
            WHEN op NOT IN ('INSTALL', 'REMOVE') THEN 'BAD_OP'
            WHEN env_id NOT IN (SELECT env_id FROM user_environment)
              OR version_id NOT IN (SELECT version_id FROM package_version) THEN 'FOREIGN_KEY'
            ELSE 'OK' END AS verdict
FROM install_request
