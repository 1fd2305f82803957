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
), foreign_keys(table_name, column_name, parent) AS (
    VALUES ('package_version', 'package_id', 'software_package'),
           ('user_environment', 'user_id', 'app_user'),
           ('environment_package', 'env_id', 'user_environment'),
           ('environment_package', 'version_id', 'package_version'),
           ('package_dependency', 'dependent_version_id', 'package_version'),
           ('package_dependency', 'required_package_id', 'software_package'),
           ('conflict_pair', 'version_id_1', 'package_version'),
           ('conflict_pair', 'version_id_2', 'package_version')
), pointers AS (
    SELECT seq, column_name, table_name, (to_json(i) ->> column_name)::bigint AS missing_id, parent
    FROM inserts i JOIN foreign_keys USING (table_name)
)
SELECT * EXCLUDE (parent), 'FOREIGN_KEY' AS reason
FROM pointers p
ANTI JOIN stored_ids s ON s.table_name = p.parent AND s.id = p.missing_id
ANTI JOIN staged_ids b ON b.table_name = p.parent AND b.id = p.missing_id AND b.seq < p.seq
WHERE missing_id IS NOT NULL
