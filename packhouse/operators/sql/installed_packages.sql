SELECT env_name, package_name, version_no
FROM environment_package
JOIN user_environment USING (env_id)
JOIN package_version USING (version_id)
JOIN software_package USING (package_id)
