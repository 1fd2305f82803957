WITH RECURSIVE edges AS (
    SELECT DISTINCT v.package_id AS src, d.required_package_id AS dst
    FROM package_dependency d JOIN package_version v ON v.version_id = d.dependent_version_id
), paths(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT p.src, e.dst FROM paths p JOIN edges e ON e.src = p.dst
), reach AS (
    SELECT dependent_version_id, required_package_id FROM package_dependency
    UNION
    SELECT dependent_version_id, dst FROM package_dependency JOIN paths ON src = required_package_id
), heads AS (
    SELECT DISTINCT * FROM release_request QUALIFY seq = min(seq) OVER (PARTITION BY txn_id)
), all_edges AS (
    SELECT src, dst FROM edges
    UNION
    SELECT h.package_id, r.required_package_id
    FROM heads h JOIN release_request r ON r.txn_id = h.txn_id AND r.seq > h.seq
    WHERE h.package_id <> r.required_package_id
), rebuilt(dependent_version_id, required_package_id) AS (
    SELECT dependent_version_id, required_package_id FROM package_dependency
    UNION
    SELECT dependent_version_id, dst FROM rebuilt JOIN all_edges ON src = required_package_id
)
SELECT * FROM rebuilt EXCEPT SELECT * FROM reach
