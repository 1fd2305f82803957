WITH inserts AS (SELECT DISTINCT * FROM staged_change WHERE op = 'INSERT')
SELECT seq, env_id, version_id, IF(is_active_omitted, 1, is_active) AS is_active
FROM inserts WHERE table_name = 'environment_package'
