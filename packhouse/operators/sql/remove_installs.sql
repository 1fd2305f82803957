SELECT DISTINCT seq, r.env_id, r.version_id,
       IF(i.env_id IS NOT NULL AND seq = min(seq) OVER (PARTITION BY r.env_id, r.version_id),
          'REMOVED', 'NOT_INSTALLED') AS status
FROM install_request r
LEFT JOIN environment_package i ON i.env_id = r.env_id AND i.version_id = r.version_id
WHERE op = 'REMOVE' AND r.env_id IS NOT NULL AND r.version_id IS NOT NULL
