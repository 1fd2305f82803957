WITH inserts AS (SELECT DISTINCT * FROM staged_change WHERE op = 'INSERT'),
stored_rows(table_name, key_1, key_2, fields) AS (
    SELECT 'app_user', user_id, NULL::bigint, to_json(t) FROM app_user t
    UNION ALL
    SELECT 'software_package', package_id, NULL::bigint, to_json(t) FROM software_package t
    UNION ALL
    SELECT 'package_version', version_id, NULL::bigint, to_json(t) FROM package_version t
    UNION ALL
    SELECT 'user_environment', env_id, NULL::bigint, to_json(t) FROM user_environment t
    UNION ALL
    SELECT 'environment_package', env_id, version_id, to_json(t) FROM environment_package t
    UNION ALL
    SELECT 'package_dependency', dependent_version_id, required_package_id, to_json(t)
    FROM package_dependency t
    UNION ALL
    SELECT 'conflict_pair', version_id_1, version_id_2, to_json(t) FROM conflict_pair t
), keys(table_name, key_name, first_column, last_column) AS (
    VALUES ('app_user', 'PRIMARY', 'user_id', 'user_id'),
           ('software_package', 'PRIMARY', 'package_id', 'package_id'),
           ('package_version', 'PRIMARY', 'version_id', 'version_id'),
           ('user_environment', 'PRIMARY', 'env_id', 'env_id'),
           ('environment_package', 'PRIMARY', 'env_id', 'version_id'),
           ('package_dependency', 'PRIMARY', 'dependent_version_id', 'required_package_id'),
           ('conflict_pair', 'PRIMARY', 'version_id_1', 'version_id_2'),
           ('app_user', 'username', 'username', 'username'),
           ('app_user', 'email', 'email', 'email'),
           ('software_package', 'package_name', 'package_name', 'package_name')
), all_rows AS (
    SELECT seq, table_name, to_json(i) AS fields FROM inserts i
    UNION ALL
    SELECT NULL, table_name, fields FROM stored_rows
), uses AS (
    SELECT seq, key_name, table_name,
           lower(strip_accents((fields ->> first_column) || '/' || (fields ->> last_column)))
           AS value
    FROM all_rows JOIN keys USING (table_name)
)
SELECT u.seq, key_name, table_name, IF(bool_or(earlier.seq IS NULL), 'STORED', 'BATCH') AS clash,
       'DUPLICATE' AS reason
FROM uses u JOIN uses earlier USING (table_name, key_name, value)
WHERE u.seq IS NOT NULL AND (earlier.seq IS NULL OR earlier.seq < u.seq)
GROUP BY 1, 2, 3
