WITH actions AS (SELECT * FROM install_audit_log WHERE action IN ('INSTALLED', 'REMOVED')),
days AS (
    SELECT package_id, action_timestamp::date AS activity_date,
           count(*) FILTER (action = 'INSTALLED') AS installs,
           count(*) FILTER (action = 'REMOVED') AS removals
    FROM actions JOIN package_version USING (version_id)
    WHERE action_timestamp IS NOT NULL GROUP BY ALL
)
SELECT d.package_id, d.activity_date, d.installs, d.removals,
       (sum(e.installs) FILTER (d.activity_date - e.activity_date < 7))::bigint AS installs_7d,
       sum(e.installs - e.removals)::bigint AS net_total
FROM days d JOIN days e ON e.package_id = d.package_id AND e.activity_date <= d.activity_date
GROUP BY 1, 2, 3, 4
