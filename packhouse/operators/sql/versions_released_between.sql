SELECT version_id, version_no FROM package_version WHERE year(release_date) = 2025
