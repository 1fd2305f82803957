SELECT version_id FROM package_version v
WHERE (SELECT count(*) FROM user_environment) = (
    SELECT count(*) FROM environment_package i JOIN user_environment USING (env_id)
    WHERE i.version_id = v.version_id
)
