WITH counted AS (
    SELECT min(env_name) OVER (PARTITION BY lower(strip_accents(env_name))) AS env_name, version_no
    FROM environment_package
    JOIN user_environment USING (env_id)
    JOIN package_version USING (version_id)
)
SELECT env_name, min(version_no) AS version_no, count(*) AS count
FROM counted GROUP BY env_name, lower(strip_accents(version_no))
UNION ALL
SELECT env_name, NULL, count(*) FROM counted GROUP BY env_name
UNION ALL
SELECT NULL, NULL, count(*) FROM counted HAVING count(*) > 0
