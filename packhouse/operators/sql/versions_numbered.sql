SELECT * FROM package_version WHERE lower(strip_accents(version_no)) = '99.9.9'
