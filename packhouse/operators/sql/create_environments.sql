WITH rivals AS (
    SELECT version_id_1 AS version_id, version_id_2 AS rival_id FROM conflict_pair
    UNION
    SELECT version_id_2, version_id_1 FROM conflict_pair
), steps AS (
    SELECT DISTINCT *, seq = min(seq) OVER (PARTITION BY txn_id) AS is_head FROM environment_request
), judged AS (
    SELECT txn_id, seq, CASE
        WHEN is_head THEN CASE
            WHEN user_id IS NULL OR env_name IS NULL OR created_at IS NULL THEN 'NOT_NULL'
            WHEN length(env_name) > 100 THEN 'TOO_LONG'
            WHEN user_id NOT IN (SELECT user_id FROM app_user) THEN 'FOREIGN_KEY' END
        WHEN version_id IS NULL THEN 'NOT_NULL'
        WHEN EXISTS (FROM steps e JOIN rivals r USING (version_id)
                     WHERE e.txn_id = s.txn_id AND e.seq < s.seq AND NOT e.is_head
                       AND r.rival_id = s.version_id) THEN 'CONFLICT'
        WHEN EXISTS (FROM steps e
                     WHERE e.txn_id = s.txn_id AND e.seq < s.seq AND NOT e.is_head
                       AND e.version_id = s.version_id) THEN 'DUPLICATE'
        WHEN version_id NOT IN (SELECT version_id FROM package_version) THEN 'FOREIGN_KEY'
    END AS fault
    FROM steps s
), verdicts AS (
    SELECT txn_id, min(seq) AS first_seq, count(*) - 1 AS lines,
           first(fault ORDER BY seq) FILTER (fault IS NOT NULL) AS first_fault,
           min(seq) FILTER (fault IS NOT NULL) AS failed_seq
    FROM judged GROUP BY txn_id
), ids_in_use AS (
    SELECT env_id FROM user_environment
    UNION ALL SELECT env_id FROM environment_package
    UNION ALL SELECT env_id FROM install_audit_log
)
SELECT txn_id, coalesce(first_fault, 'CREATED') AS status, failed_seq,
       IF(failed_seq IS NULL,
          (SELECT coalesce(max(env_id), 0) FROM ids_in_use)
          + row_number() OVER (PARTITION BY failed_seq ORDER BY first_seq),
          NULL) AS env_id,
       IF(failed_seq IS NULL, lines, 0) AS installs
FROM verdicts
