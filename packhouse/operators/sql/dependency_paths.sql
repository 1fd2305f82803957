WITH RECURSIVE edges AS (
    SELECT DISTINCT v.package_id AS src, d.required_package_id AS dst
    FROM package_dependency d JOIN package_version v ON v.version_id = d.dependent_version_id
),
found(dependent_version_id, required_package_id, depth, via_package_id)
USING KEY (dependent_version_id, required_package_id) AS (
    SELECT dependent_version_id, required_package_id, 1, NULL::bigint FROM package_dependency
    UNION ALL
    SELECT f.dependent_version_id, e.dst, min(f.depth) + 1, min(e.src)
    FROM found f JOIN edges e ON e.src = f.required_package_id
    ANTI JOIN recurring.found seen
      ON seen.dependent_version_id = f.dependent_version_id AND seen.required_package_id = e.dst
    GROUP BY 1, 2
)
SELECT * FROM found
