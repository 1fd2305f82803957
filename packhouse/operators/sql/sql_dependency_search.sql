WITH RECURSIVE reach(version_id, package_id) AS (
    SELECT dependent_version_id, required_package_id FROM package_dependency
    UNION
    SELECT reach.version_id, d.required_package_id
    FROM reach
    JOIN package_version v USING (package_id)
    JOIN package_dependency d ON d.dependent_version_id = v.version_id
)
SELECT env_id, package_id, package_name, count(*) AS needed_by
FROM environment_package JOIN reach USING (version_id) JOIN software_package USING (package_id)
WHERE contains(lower(strip_accents(description)), 'graphics')
GROUP BY ALL
