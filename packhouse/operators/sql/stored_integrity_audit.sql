WITH stored_rows(table_name, key_1, key_2, fields) AS (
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
), foreign_keys(table_name, column_name, parent) AS (
    VALUES ('package_version', 'package_id', 'software_package'),
           ('user_environment', 'user_id', 'app_user'),
           ('environment_package', 'env_id', 'user_environment'),
           ('environment_package', 'version_id', 'package_version'),
           ('package_dependency', 'dependent_version_id', 'package_version'),
           ('package_dependency', 'required_package_id', 'software_package'),
           ('conflict_pair', 'version_id_1', 'package_version'),
           ('conflict_pair', 'version_id_2', 'package_version')
), texts(table_name, column_name, max_length, is_unique) AS (
    VALUES ('app_user', 'username', 100, true),
           ('app_user', 'email', 255, true),
           ('software_package', 'package_name', 100, true),
           ('package_version', 'version_no', 50, false),
           ('user_environment', 'env_name', 100, false),
           ('package_dependency', 'constraint_desc', 255, false),
           ('conflict_pair', 'reason', 255, false)
)
SELECT r.table_name, r.key_1, r.key_2, column_name, 'FOREIGN_KEY' AS reason
FROM stored_rows r JOIN foreign_keys USING (table_name)
ANTI JOIN stored_rows p ON p.table_name = parent AND p.key_1 = (r.fields ->> column_name)::bigint
UNION ALL
SELECT table_name, key_1, key_2, column_name, 'TOO_LONG'
FROM stored_rows JOIN texts USING (table_name) WHERE length(fields ->> column_name) > max_length
UNION ALL
SELECT table_name, key_1, key_2, column_name, 'DUPLICATE'
FROM stored_rows JOIN texts USING (table_name) WHERE is_unique
QUALIFY key_1 > min(key_1)
                OVER (PARTITION BY column_name, lower(strip_accents(fields ->> column_name)))
UNION ALL
SELECT 'conflict_pair', version_id_1, version_id_2, 'version_id_1', 'CHECK'
FROM conflict_pair WHERE version_id_1 >= version_id_2
UNION ALL
SELECT 'package_dependency', version_id, package_id, 'required_package_id', 'SELF_DEPENDENCY'
FROM package_dependency
JOIN package_version ON version_id = dependent_version_id AND package_id = required_package_id
