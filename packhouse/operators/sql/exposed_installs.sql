WITH RECURSIVE dependents(version_id, depth) USING KEY (version_id) AS (
    SELECT dependent_version_id, 1
    FROM package_dependency
    WHERE required_package_id = 5
    UNION ALL
    SELECT d.dependent_version_id, min(found.depth) + 1
    FROM dependents found
    JOIN package_version v USING (version_id)
    JOIN package_dependency d ON d.required_package_id = v.package_id
    ANTI JOIN recurring.dependents seen ON seen.version_id = d.dependent_version_id
    GROUP BY 1
), exposed AS (
    FROM dependents UNION ALL SELECT version_id, 0 FROM package_version WHERE package_id = 5
)
SELECT user_id, env_id, version_id, min(depth) AS depth
FROM environment_package JOIN exposed USING (version_id) LEFT JOIN user_environment USING (env_id)
GROUP BY ALL
