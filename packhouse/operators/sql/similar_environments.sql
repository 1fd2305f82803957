WITH contents AS (
    SELECT env_id, list(version_id ORDER BY version_id) AS versions
    FROM environment_package GROUP BY env_id
), members AS (
    SELECT env_id, len(versions) AS size, unnest(versions) AS version_id
    FROM (SELECT min(env_id) AS env_id, versions FROM contents GROUP BY versions)
)
SELECT a.env_id AS env_id_1, b.env_id AS env_id_2, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.version_id = b.version_id AND a.env_id < b.env_id
GROUP BY a.env_id, b.env_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
