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
SELECT *, NULL::bigint AS source_seq FROM conflict_pair
UNION ALL
SELECT low, high, left(reason, 255), seq
FROM reports
SEMI JOIN package_version a ON a.version_id = low
SEMI JOIN package_version b ON b.version_id = high
QUALIFY row_number() OVER (PARTITION BY low, high ORDER BY seq) = 1
