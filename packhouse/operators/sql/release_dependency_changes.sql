WITH steps AS (
    SELECT version_id, package_id,
           lag(version_id) OVER (PARTITION BY package_id ORDER BY release_date, version_id)
           AS previous_version_id
    FROM package_version WHERE release_date IS NOT NULL
    QUALIFY previous_version_id IS NOT NULL
), sides AS (
    SELECT *, unnest([version_id, previous_version_id]) AS dependent_version_id FROM steps
)
SELECT version_id, required_package_id, package_id, previous_version_id,
       CASE WHEN count(*) = 2 THEN 'CHANGED'
            WHEN bool_or(dependent_version_id = version_id) THEN 'ADDED'
            ELSE 'DROPPED' END AS change_kind
FROM sides JOIN package_dependency USING (dependent_version_id)
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT [constraint_desc]) = count(*)
