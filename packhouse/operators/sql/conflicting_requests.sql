WITH rivals AS (
    SELECT version_id_1 AS version_id, version_id_2 AS rival_id FROM conflict_pair
    UNION
    SELECT version_id_2, version_id_1 FROM conflict_pair
)
SELECT q.seq, q.env_id, q.version_id, count(DISTINCT r.rival_id) AS blockers,
       min(r.rival_id) AS first_blocker_id, 'CONFLICT' AS reason
FROM install_request q
JOIN rivals r USING (version_id)
JOIN environment_package i ON i.env_id = q.env_id AND i.version_id = r.rival_id
WHERE q.op = 'INSTALL'
GROUP BY 1, 2, 3
