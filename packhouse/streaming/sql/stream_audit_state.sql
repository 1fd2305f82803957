WITH actions AS (SELECT * FROM install_audit_log WHERE action IN ('INSTALLED', 'REMOVED'))
SELECT env_id, version_id, audit_id AS last_audit_id, action = 'INSTALLED' AS is_installed,
       action_timestamp AS changed_at,
       count(*) FILTER (action = 'INSTALLED') OVER same AS installs,
       count(*) FILTER (action = 'REMOVED') OVER same AS removals
FROM actions
WINDOW same AS (PARTITION BY env_id, version_id)
QUALIFY audit_id = max(audit_id) OVER same
