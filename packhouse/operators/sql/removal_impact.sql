WITH sole AS (
    SELECT env_id, version_id, package_id
    FROM environment_package JOIN package_version USING (version_id)
    QUALIFY count(*) OVER (PARTITION BY env_id, package_id) = 1
)
SELECT DISTINCT r.seq, d.dependent_version_id, r.env_id, r.version_id, s.package_id
FROM install_request r
JOIN sole s USING (env_id, version_id)
JOIN environment_package i ON i.env_id = r.env_id AND i.version_id <> r.version_id
JOIN package_dependency d
  ON d.dependent_version_id = i.version_id AND d.required_package_id = s.package_id
WHERE r.op = 'REMOVE'
