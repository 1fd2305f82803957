WITH deletes AS (SELECT * FROM staged_change WHERE op = 'DELETE'),
users AS (
    SELECT user_id FROM app_user
    WHERE user_id IN (SELECT user_id FROM deletes WHERE table_name = 'app_user')
), packages AS (
    SELECT package_id FROM software_package
    WHERE package_id IN (SELECT package_id FROM deletes WHERE table_name = 'software_package')
), versions AS (
    SELECT version_id FROM package_version
    WHERE version_id IN (SELECT version_id FROM deletes WHERE table_name = 'package_version')
       OR package_id IN (FROM packages)
), environments AS (
    SELECT env_id FROM user_environment
    WHERE env_id IN (SELECT env_id FROM deletes WHERE table_name = 'user_environment')
       OR user_id IN (FROM users)
)
SELECT 'app_user' AS table_name, user_id AS key_1, NULL::bigint AS key_2 FROM users
UNION ALL SELECT 'software_package', package_id, NULL FROM packages
UNION ALL SELECT 'package_version', version_id, NULL FROM versions
UNION ALL SELECT 'user_environment', env_id, NULL FROM environments
UNION ALL
SELECT 'environment_package', env_id, version_id FROM environment_package
WHERE env_id IN (FROM environments) OR version_id IN (FROM versions)
UNION ALL
SELECT 'package_dependency', dependent_version_id, required_package_id FROM package_dependency
WHERE dependent_version_id IN (FROM versions) OR required_package_id IN (FROM packages)
UNION ALL
SELECT 'conflict_pair', version_id_1, version_id_2 FROM conflict_pair
WHERE version_id_1 IN (FROM versions) OR version_id_2 IN (FROM versions)
