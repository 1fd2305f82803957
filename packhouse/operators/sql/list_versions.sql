SELECT version_id, package_name, version_no,
       row_number() OVER (ORDER BY lower(strip_accents(package_name)) COLLATE en,
                                   lower(strip_accents(version_no)) COLLATE en,
                                   version_id) AS row_no
FROM package_version JOIN software_package USING (package_id)
