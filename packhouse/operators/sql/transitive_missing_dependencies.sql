WITH RECURSIVE edges AS (
    SELECT DISTINCT v.package_id AS src, d.required_package_id AS dst
    FROM package_dependency d JOIN package_version v ON v.version_id = d.dependent_version_id
), paths(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT p.src, e.dst FROM paths p JOIN edges e ON e.src = p.dst
), reach AS (
    SELECT dependent_version_id, required_package_id FROM package_dependency
    UNION
    SELECT dependent_version_id, dst FROM package_dependency JOIN paths ON src = required_package_id
), held AS (
    SELECT DISTINCT env_id, package_id
    FROM environment_package JOIN package_version USING (version_id)
)
SELECT i.env_id, r.required_package_id, count(*) AS needed_by,
       count(d.dependent_version_id) > 0 AS is_direct
FROM environment_package i
JOIN reach r ON r.dependent_version_id = i.version_id
LEFT JOIN package_dependency d
  ON d.dependent_version_id = i.version_id AND d.required_package_id = r.required_package_id
ANTI JOIN held h ON h.env_id = i.env_id AND h.package_id = r.required_package_id
GROUP BY 1, 2
