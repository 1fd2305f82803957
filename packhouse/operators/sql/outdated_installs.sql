WITH dated AS (
    SELECT *, coalesce(release_date < max(release_date) OVER (PARTITION BY package_id), false)
              AS is_outdated
    FROM package_version
)
SELECT username, env_name, package_name,
       version_no AS installed_version, release_date AS installed_date
FROM environment_package
JOIN dated USING (version_id)
JOIN software_package USING (package_id)
JOIN user_environment USING (env_id)
JOIN app_user USING (user_id)
WHERE is_outdated
