WITH inserts AS (SELECT DISTINCT * FROM staged_change WHERE op = 'INSERT')
SELECT seq, dependent_version_id, required_package_id, 'SELF_DEPENDENCY' AS reason
FROM inserts JOIN package_version v ON v.version_id = dependent_version_id
WHERE table_name = 'package_dependency' AND v.package_id = required_package_id
