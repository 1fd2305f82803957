WITH held AS (
    SELECT DISTINCT env_id, package_id
    FROM environment_package JOIN package_version USING (version_id)
), missing AS (
    SELECT i.env_id, i.version_id, d.required_package_id
    FROM environment_package i
    JOIN package_dependency d ON d.dependent_version_id = i.version_id
    ANTI JOIN held h ON h.env_id = i.env_id AND h.package_id = d.required_package_id
), dated AS (
    SELECT *, coalesce(release_date < max(release_date) OVER (PARTITION BY package_id), false)
              AS is_outdated
    FROM package_version
), clashes AS (
    SELECT a.env_id
    FROM conflict_pair
    JOIN environment_package a ON a.version_id = version_id_1 AND a.is_active = 1
    JOIN environment_package b ON b.version_id = version_id_2 AND b.is_active = 1
    WHERE a.env_id = b.env_id
), figures AS (
    SELECT e.env_id, count(i.version_id) AS installs,
           count(*) FILTER (i.is_active = 1) AS active_installs,
           count(*) FILTER (is_outdated) AS outdated,
           (SELECT count(*) FROM clashes c WHERE c.env_id = e.env_id) AS conflicts,
           (SELECT count(DISTINCT required_package_id) FROM missing m WHERE m.env_id = e.env_id)
           AS missing_packages
    FROM user_environment e
    LEFT JOIN environment_package i USING (env_id)
    LEFT JOIN dated USING (version_id)
    GROUP BY e.env_id
)
SELECT *, conflicts + missing_packages = 0 AS healthy FROM figures
