WITH stored_rows(table_name, fields) AS (
    SELECT 'app_user', to_json(t) FROM app_user t
    UNION ALL SELECT 'software_package', to_json(t) FROM software_package t
    UNION ALL SELECT 'package_version', to_json(t) FROM package_version t
    UNION ALL SELECT 'user_environment', to_json(t) FROM user_environment t
    UNION ALL SELECT 'environment_package', to_json(t) FROM environment_package t
    UNION ALL SELECT 'package_dependency', to_json(t) FROM package_dependency t
    UNION ALL SELECT 'conflict_pair', to_json(t) FROM conflict_pair t
    UNION ALL SELECT 'install_audit_log', to_json(t) FROM install_audit_log t
)
SELECT table_name, column_name, count(fields) AS row_count,
       count(fields) - count(fields ->> column_name) AS null_count,
       (max(length(fields ->> column_name)) FILTER (data_type = 'VARCHAR'))::int AS max_length
FROM information_schema.columns LEFT JOIN stored_rows USING (table_name)
WHERE table_name IN ('app_user', 'software_package', 'package_version', 'user_environment',
                     'environment_package', 'package_dependency', 'conflict_pair',
                     'install_audit_log')
GROUP BY 1, 2
