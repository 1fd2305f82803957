WITH RECURSIVE edges AS (
    SELECT DISTINCT v.package_id AS src, d.required_package_id AS dst
    FROM package_dependency d JOIN package_version v ON v.version_id = d.dependent_version_id
), shortest(src, dst, steps) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM edges
    UNION ALL
    SELECT s.src, e.dst, min(s.steps) + 1
    FROM shortest s JOIN edges e ON e.src = s.dst
    ANTI JOIN recurring.shortest seen ON seen.src = s.src AND seen.dst = e.dst
    GROUP BY 1, 2
), heads AS (
    SELECT DISTINCT * FROM release_request QUALIFY seq = min(seq) OVER (PARTITION BY txn_id)
)
SELECT DISTINCT r.seq, r.txn_id, h.package_id, r.required_package_id, s.steps + 1 AS cycle_length
FROM heads h
JOIN release_request r ON r.txn_id = h.txn_id AND r.seq > h.seq
JOIN shortest s ON s.src = r.required_package_id AND s.dst = h.package_id
WHERE s.src <> s.dst
