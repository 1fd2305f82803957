WITH contents AS (
    SELECT env_id, list(version_id ORDER BY version_id) AS versions
    FROM environment_package GROUP BY env_id
)
SELECT env_id, min(env_id) OVER same AS group_id, count(*) OVER same AS group_size,
       len(versions) AS installs
FROM contents
WINDOW same AS (PARTITION BY versions)
QUALIFY group_size > 1
