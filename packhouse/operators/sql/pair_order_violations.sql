WITH inserts AS (SELECT DISTINCT * FROM staged_change WHERE op = 'INSERT')
SELECT seq, version_id_1, version_id_2, 'CHECK' AS reason
FROM inserts WHERE table_name = 'conflict_pair' AND NOT version_id_1 < version_id_2
