WITH rivals AS (
    SELECT version_id_1 AS version_id, version_id_2 AS rival_id FROM conflict_pair
    UNION
    SELECT version_id_2, version_id_1 FROM conflict_pair
)
SELECT d.dependent_version_id, d.required_package_id, count(c.version_id) AS candidates,
       IF(candidates = 0, 'NO_VERSIONS', 'ALL_CONFLICT') AS reason
FROM package_dependency d
JOIN package_version v ON v.version_id = d.dependent_version_id
LEFT JOIN package_version c ON c.package_id = d.required_package_id
LEFT JOIN rivals r ON r.version_id = v.version_id AND r.rival_id = c.version_id
GROUP BY 1, 2 HAVING count(c.version_id) = count(r.rival_id)
