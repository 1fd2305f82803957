SELECT package_id FROM package_version
GROUP BY package_id QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1
