SELECT version_id, version_no
FROM package_version ANTI JOIN package_dependency ON dependent_version_id = version_id
