WITH actions AS (SELECT * FROM install_audit_log WHERE action IN ('INSTALLED', 'REMOVED')),
latest AS (
    SELECT * FROM actions QUALIFY audit_id = max(audit_id) OVER (PARTITION BY env_id, version_id)
)
SELECT env_id, version_id, IF(action IS NULL, 'NEVER_LOGGED', 'LOGGED_REMOVED') AS finding,
       audit_id AS last_audit_id
FROM environment_package LEFT JOIN latest USING (env_id, version_id)
WHERE action IS DISTINCT FROM 'INSTALLED'
UNION ALL
SELECT env_id, version_id,
       IF(env_id IN (SELECT env_id FROM user_environment)
          AND version_id IN (SELECT version_id FROM package_version),
          'NOT_STORED', 'PARENT_DELETED'),
       audit_id
FROM latest ANTI JOIN environment_package USING (env_id, version_id)
WHERE action = 'INSTALLED'
