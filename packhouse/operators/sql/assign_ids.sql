WITH inserts AS (SELECT DISTINCT * FROM staged_change WHERE op = 'INSERT'),
stored_ids(table_name, id) AS (
    SELECT 'app_user', user_id FROM app_user
    UNION ALL SELECT 'software_package', package_id FROM software_package
    UNION ALL SELECT 'package_version', version_id FROM package_version
    UNION ALL SELECT 'user_environment', env_id FROM user_environment
), staged_ids(seq, table_name, id) AS (
    SELECT seq, table_name, user_id FROM inserts WHERE table_name = 'app_user'
    UNION ALL SELECT seq, table_name, package_id FROM inserts WHERE table_name = 'software_package'
    UNION ALL SELECT seq, table_name, version_id FROM inserts WHERE table_name = 'package_version'
    UNION ALL SELECT seq, table_name, env_id FROM inserts WHERE table_name = 'user_environment'
), largest AS (
    SELECT table_name, coalesce(max(id), 0) AS top
    FROM (FROM stored_ids UNION ALL BY NAME FROM staged_ids) GROUP BY ALL
)
SELECT seq, table_name,
       coalesce(id, top + row_number() OVER (PARTITION BY table_name, id ORDER BY seq))
       AS assigned_id,
       id IS NULL AS is_new
FROM staged_ids JOIN largest USING (table_name)
