WITH dated AS (
    SELECT *, coalesce(release_date < max(release_date) OVER (PARTITION BY package_id), false)
              AS is_outdated
    FROM package_version
), used AS (
    SELECT *, count(*) OVER (PARTITION BY version_id) AS uses
    FROM environment_package JOIN dated USING (version_id) JOIN user_environment USING (env_id)
)
SELECT package_id, count(env_id) AS installs, count(DISTINCT env_id) AS environments,
       count(DISTINCT user_id) AS users,
       first(version_id ORDER BY uses DESC, version_id DESC) AS top_version_id,
       avg(is_outdated::int) AS outdated_share
FROM software_package LEFT JOIN used USING (package_id)
GROUP BY ALL
