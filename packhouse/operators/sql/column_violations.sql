WITH inserts AS (SELECT DISTINCT * FROM staged_change WHERE op = 'INSERT'),
rules(table_name, column_name, required, max_length) AS (
    VALUES ('app_user', 'username', true, 100),
           ('app_user', 'email', true, 255),
           ('software_package', 'package_name', true, 100),
           ('package_version', 'package_id', true, NULL),
           ('package_version', 'version_no', true, 50),
           ('user_environment', 'user_id', true, NULL),
           ('user_environment', 'env_name', true, 100),
           ('user_environment', 'created_at', true, NULL),
           ('environment_package', 'env_id', true, NULL),
           ('environment_package', 'version_id', true, NULL),
           ('package_dependency', 'dependent_version_id', true, NULL),
           ('package_dependency', 'required_package_id', true, NULL),
           ('package_dependency', 'constraint_desc', false, 255),
           ('conflict_pair', 'version_id_1', true, NULL),
           ('conflict_pair', 'version_id_2', true, NULL),
           ('conflict_pair', 'reason', false, 255)
), cells AS (
    SELECT seq, rules.*, to_json(i) ->> column_name AS value
    FROM inserts i JOIN rules USING (table_name)
)
SELECT seq, column_name, table_name, IF(value IS NULL, 'NOT_NULL', 'TOO_LONG') AS reason
FROM cells WHERE (required AND value IS NULL) OR length(value) > max_length
