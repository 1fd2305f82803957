WITH actions AS (SELECT * FROM install_audit_log WHERE action IN ('INSTALLED', 'REMOVED')),
switches AS (
    SELECT * FROM actions
    QUALIFY action <> lag(action, 1, 'REMOVED')
                      OVER (PARTITION BY env_id, version_id ORDER BY audit_id)
)
SELECT audit_id AS opened_audit_id, env_id, version_id, action_timestamp AS installed_at,
       lead(audit_id) OVER later AS closed_audit_id, lead(action_timestamp) OVER later AS removed_at
FROM switches
WINDOW later AS (PARTITION BY env_id, version_id ORDER BY audit_id)
QUALIFY action = 'INSTALLED'
