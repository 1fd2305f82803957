SELECT a.audit_id, a.env_id, a.version_id, count(*) AS newer_releases,
       first(n.version_id ORDER BY n.release_date DESC, n.version_id DESC) AS newest_version_id,
       max(n.release_date - v.release_date)::int AS days_behind
FROM install_audit_log a
JOIN package_version v USING (version_id)
JOIN package_version n ON n.package_id = v.package_id AND n.release_date > v.release_date
WHERE a.action = 'INSTALLED' AND n.release_date <= a.action_timestamp::date
GROUP BY 1, 2, 3
