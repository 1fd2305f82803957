WITH RECURSIVE edges AS (
    SELECT DISTINCT v.package_id AS src, d.required_package_id AS dst
    FROM package_dependency d JOIN package_version v ON v.version_id = d.dependent_version_id
), paths(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT p.src, e.dst FROM paths p JOIN edges e ON e.src = p.dst
)
SELECT a.src AS package_id, min(a.dst) AS cycle_id, count(*) AS cycle_size
FROM paths a JOIN paths b ON b.src = a.dst AND b.dst = a.src
GROUP BY 1 HAVING cycle_size > 1
