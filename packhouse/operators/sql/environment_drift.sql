WITH contents AS (
    SELECT env_id, list(version_id ORDER BY version_id) AS versions
    FROM environment_package GROUP BY env_id
), owned AS (
    SELECT env_id, user_id, coalesce(versions, []) AS versions,
           first(env_id) OVER (PARTITION BY user_id ORDER BY created_at, env_id) AS baseline_env_id
    FROM user_environment LEFT JOIN contents USING (env_id)
)
SELECT e.env_id, e.user_id, e.baseline_env_id,
       len(list_intersect(e.versions, b.versions)) AS shared,
       len(e.versions) - shared AS only_here, len(b.versions) - shared AS only_baseline
FROM owned e JOIN owned b ON b.env_id = e.baseline_env_id
WHERE e.env_id <> b.env_id
