WITH actions AS (SELECT * FROM install_audit_log WHERE action IN ('INSTALLED', 'REMOVED'))
SELECT env_id, version_id, audit_id, action_timestamp AS installed_at
FROM actions
WHERE action_timestamp <= TIMESTAMP '2025-10-01'
QUALIFY audit_id = max(audit_id) OVER (PARTITION BY env_id, version_id) AND action = 'INSTALLED'
