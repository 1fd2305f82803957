WITH RECURSIVE edges AS (
    SELECT DISTINCT v.package_id AS src, d.required_package_id AS dst
    FROM package_dependency d JOIN package_version v ON v.version_id = d.dependent_version_id
), paths(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT p.src, e.dst FROM paths p JOIN edges e ON e.src = p.dst
), units AS (
    SELECT a.src AS package_id, min(a.dst) AS unit_id
    FROM paths a JOIN paths b ON b.src = a.dst AND b.dst = a.src GROUP BY 1
), unit_edges AS (
    SELECT DISTINCT coalesce(a.unit_id, src) AS upper_unit, coalesce(b.unit_id, dst) AS lower_unit
    FROM edges LEFT JOIN units a ON a.package_id = src LEFT JOIN units b ON b.package_id = dst
    WHERE upper_unit <> lower_unit
), climbs(unit_id, tier) AS (
    SELECT upper_unit, 2 FROM unit_edges
    UNION
    SELECT upper_unit, tier + 1 FROM climbs JOIN unit_edges ON lower_unit = unit_id
)
SELECT p.package_id, coalesce(u.unit_id, p.package_id) AS unit_id, coalesce(max(c.tier), 1) AS tier
FROM software_package p
LEFT JOIN units u USING (package_id)
LEFT JOIN climbs c ON c.unit_id = coalesce(u.unit_id, p.package_id)
GROUP BY 1, 2
