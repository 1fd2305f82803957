WITH held AS (
    SELECT DISTINCT env_id, package_id
    FROM environment_package JOIN package_version USING (version_id)
)
SELECT DISTINCT r.seq, r.env_id, r.version_id, d.required_package_id
FROM install_request r
JOIN package_dependency d ON d.dependent_version_id = r.version_id
ANTI JOIN held h ON h.env_id = r.env_id AND h.package_id = d.required_package_id
ANTI JOIN package_version v ON v.version_id = r.version_id AND v.package_id = d.required_package_id
WHERE r.op = 'INSTALL' AND r.env_id IS NOT NULL
