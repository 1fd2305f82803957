SELECT keyword, package_id, package_name, description
FROM software_package
JOIN (VALUES ('graphics'), ('net_kit'), ('geo%core')) AS wanted(keyword)
  ON lower(strip_accents(package_name)) LIKE '%' || keyword || '%'
