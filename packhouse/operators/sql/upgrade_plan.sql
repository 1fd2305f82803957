WITH held AS (
    SELECT DISTINCT env_id, package_id
    FROM environment_package JOIN package_version USING (version_id)
), rivals AS (
    SELECT version_id_1 AS version_id, version_id_2 AS rival_id FROM conflict_pair
    UNION
    SELECT version_id_2, version_id_1 FROM conflict_pair
), dated AS (
    SELECT *, coalesce(release_date < max(release_date) OVER (PARTITION BY package_id), false)
              AS is_outdated
    FROM package_version
), targets AS (
    SELECT *, first(version_id) OVER (
        PARTITION BY package_id ORDER BY release_date DESC NULLS LAST, version_id DESC
    ) AS target_version_id
    FROM dated
), upgrades AS (
    SELECT env_id, version_id, target_version_id,
           (SELECT count(*) FROM package_dependency d
            WHERE d.dependent_version_id = target_version_id AND NOT EXISTS (
                FROM held h WHERE h.env_id = i.env_id AND h.package_id = d.required_package_id
           )) AS missing_packages
    FROM environment_package i JOIN targets USING (version_id)
    WHERE is_outdated
)
SELECT env_id, version_id, target_version_id,
       CASE WHEN EXISTS (FROM environment_package i
                         WHERE i.env_id = u.env_id AND i.version_id = u.target_version_id)
            THEN 'ALREADY_INSTALLED'
            WHEN EXISTS (FROM rivals r JOIN environment_package i ON i.version_id = r.rival_id
                         WHERE r.version_id = u.target_version_id AND i.env_id = u.env_id
                           AND i.version_id <> u.version_id)
            THEN 'CONFLICT'
            WHEN missing_packages > 0 THEN 'NEEDS_PACKAGES'
            ELSE 'READY' END AS status,
       missing_packages
FROM upgrades u
