WITH held AS (
    SELECT DISTINCT env_id, package_id
    FROM environment_package JOIN package_version USING (version_id)
), edges AS (
    SELECT DISTINCT v.package_id AS src, d.required_package_id AS dst
    FROM package_dependency d JOIN package_version v ON v.version_id = d.dependent_version_id
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY package_id) AS holders,
           (SELECT count(DISTINCT env_id) FROM held) AS total
    FROM held
), pairs AS (
    SELECT a.package_id, b.package_id AS with_package_id, count(*) AS together,
           a.holders, b.holders AS with_holders, a.total
    FROM counted a JOIN counted b ON a.env_id = b.env_id AND a.package_id <> b.package_id
    GROUP BY ALL
)
SELECT package_id, with_package_id, together, together / holders AS confidence,
       together * total / (holders * with_holders) AS lift, src IS NOT NULL AS declared
FROM pairs LEFT JOIN edges ON src = package_id AND dst = with_package_id
WHERE together >= 5 AND 2 * together >= holders AND together * total >= 2 * holders * with_holders
