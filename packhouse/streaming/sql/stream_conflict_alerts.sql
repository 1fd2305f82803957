WITH rivals AS (
    SELECT version_id_1 AS version_id, version_id_2 AS rival_id FROM conflict_pair
    UNION
    SELECT version_id_2, version_id_1 FROM conflict_pair
), reports AS (
    SELECT seq, least(version_id_1, version_id_2) AS low,
           greatest(version_id_1, version_id_2) AS high, reason
    FROM staged_change s
    ANTI JOIN rivals r ON r.version_id = s.version_id_1 AND r.rival_id = s.version_id_2
    WHERE op = 'INSERT_IGNORE' AND table_name = 'conflict_pair' AND version_id_1 <> version_id_2
)
SELECT DISTINCT low AS version_id_1, high AS version_id_2, e.env_id, e.user_id,
       coalesce(a.is_active = 1 AND b.is_active = 1, false) AS both_active
FROM reports
JOIN environment_package a ON a.version_id = low
JOIN environment_package b ON b.version_id = high AND b.env_id = a.env_id
JOIN user_environment e ON e.env_id = a.env_id
