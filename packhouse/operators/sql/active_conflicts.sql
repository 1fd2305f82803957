WITH active AS (
    SELECT env_id, version_id, package_name, version_no,
           lower(strip_accents(package_name)) AS name_key,
           lower(strip_accents(version_no)) AS number_key
    FROM environment_package
    JOIN package_version USING (version_id)
    JOIN software_package USING (package_id)
    WHERE is_active = 1
)
SELECT min(e.env_name) AS env_name,
       min(a.package_name) AS installed_pkg_1, min(a.version_no) AS version_1,
       min(b.package_name) AS conflicting_pkg_2, min(b.version_no) AS version_2
FROM conflict_pair
JOIN active a ON a.version_id = version_id_1
JOIN active b ON b.version_id = version_id_2 AND b.env_id = a.env_id
JOIN user_environment e ON e.env_id = a.env_id
WHERE version_id_1 < version_id_2
GROUP BY lower(strip_accents(e.env_name)), a.name_key, a.number_key, b.name_key, b.number_key
