SELECT package_id, date_trunc('hour', ts) AS hour_start,
       count(DISTINCT seq) AS requests, count(DISTINCT env_id) AS environments
FROM install_request JOIN package_version USING (version_id)
WHERE op = 'INSTALL' AND ts IS NOT NULL AND env_id IS NOT NULL
GROUP BY ALL
