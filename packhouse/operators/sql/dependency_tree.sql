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
)
SELECT * FROM reach WHERE dependent_version_id = 42
