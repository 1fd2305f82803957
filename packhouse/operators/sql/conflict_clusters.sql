WITH RECURSIVE rivals AS (
    SELECT version_id_1 AS version_id, version_id_2 AS rival_id FROM conflict_pair
    UNION
    SELECT version_id_2, version_id_1 FROM conflict_pair
), links AS (
    SELECT * FROM rivals WHERE version_id <> rival_id
), labels(version_id, cluster_id) USING KEY (version_id) AS (
    SELECT DISTINCT version_id, version_id FROM links
    UNION ALL
    SELECT l.rival_id, min(sent.cluster_id)
    FROM labels sent JOIN links l USING (version_id)
    JOIN recurring.labels kept ON kept.version_id = l.rival_id
    WHERE sent.cluster_id < kept.cluster_id
    GROUP BY 1
)
SELECT version_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       count(*) AS rivals
FROM labels JOIN links USING (version_id)
GROUP BY 1, 2
