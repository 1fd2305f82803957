WITH named AS (
    SELECT v.version_id, own.package_name AS dependent_pkg_name,
           v.version_no AS dependent_version_no, d.required_package_id,
           needed.package_name AS required_pkg_name, d.constraint_desc
    FROM software_package own
    JOIN package_version v USING (package_id)
    JOIN package_dependency d ON d.dependent_version_id = v.version_id
    JOIN software_package needed ON needed.package_id = d.required_package_id
)
SELECT * FROM named
