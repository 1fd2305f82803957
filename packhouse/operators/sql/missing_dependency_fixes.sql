WITH held AS (
    SELECT DISTINCT env_id, package_id
    FROM environment_package JOIN package_version USING (version_id)
), missing AS (
    SELECT i.env_id, i.version_id, d.required_package_id
    FROM environment_package i
    JOIN package_dependency d ON d.dependent_version_id = i.version_id
    ANTI JOIN held h ON h.env_id = i.env_id AND h.package_id = d.required_package_id
), rivals AS (
    SELECT version_id_1 AS version_id, version_id_2 AS rival_id FROM conflict_pair
    UNION
    SELECT version_id_2, version_id_1 FROM conflict_pair
), gaps AS (
    SELECT env_id, required_package_id, count(*) AS needed_by FROM missing GROUP BY ALL
), blocked AS (
    SELECT env_id, rival_id FROM environment_package JOIN rivals USING (version_id)
), fitting AS (
    SELECT g.env_id, g.required_package_id, v.version_id, v.release_date
    FROM gaps g JOIN package_version v ON v.package_id = g.required_package_id
    ANTI JOIN blocked b ON b.env_id = g.env_id AND b.rival_id = v.version_id
)
SELECT env_id, required_package_id, needed_by, count(version_id) AS candidates,
       first(version_id ORDER BY release_date DESC NULLS LAST, version_id DESC) AS fix_version_id
FROM gaps LEFT JOIN fitting USING (env_id, required_package_id)
GROUP BY ALL
