WITH held AS (
    SELECT DISTINCT env_id, package_id
    FROM environment_package JOIN package_version USING (version_id)
), missing AS (
    SELECT i.env_id, i.version_id, d.required_package_id
    FROM environment_package i
    JOIN package_dependency d ON d.dependent_version_id = i.version_id
    ANTI JOIN held h ON h.env_id = i.env_id AND h.package_id = d.required_package_id
)
SELECT * FROM missing
