WITH steps AS (
    SELECT *, seq = min(seq) OVER (PARTITION BY txn_id) AS is_head,
           first(package_id) OVER (PARTITION BY txn_id ORDER BY seq) AS own_package_id
    FROM (SELECT DISTINCT * FROM release_request)
), judged AS (
    SELECT txn_id, seq, CASE
        WHEN is_head THEN CASE
            WHEN package_id IS NULL OR version_no IS NULL THEN 'NOT_NULL'
            WHEN length(version_no) > 50 THEN 'TOO_LONG'
            WHEN package_id NOT IN (SELECT package_id FROM software_package) THEN 'FOREIGN_KEY' END
        WHEN required_package_id IS NULL THEN 'NOT_NULL'
        WHEN length(constraint_desc) > 255 THEN 'TOO_LONG'
        WHEN required_package_id = own_package_id THEN 'SELF_DEPENDENCY'
        WHEN row_number() OVER (PARTITION BY txn_id, is_head, required_package_id ORDER BY seq) > 1
        THEN 'DUPLICATE'
        WHEN required_package_id NOT IN (SELECT package_id FROM software_package) THEN 'FOREIGN_KEY'
    END AS fault
    FROM steps
), verdicts AS (
    SELECT txn_id, min(seq) AS first_seq, count(*) - 1 AS lines,
           first(fault ORDER BY seq) FILTER (fault IS NOT NULL) AS first_fault,
           min(seq) FILTER (fault IS NOT NULL) AS failed_seq
    FROM judged GROUP BY txn_id
), ids_in_use AS (
    SELECT version_id FROM package_version
    UNION ALL SELECT dependent_version_id FROM package_dependency
    UNION ALL SELECT greatest(version_id_1, version_id_2) FROM conflict_pair
    UNION ALL SELECT version_id FROM environment_package
    UNION ALL SELECT version_id FROM install_audit_log
)
SELECT txn_id, coalesce(first_fault, 'PUBLISHED') AS status, failed_seq,
       IF(failed_seq IS NULL,
          (SELECT coalesce(max(version_id), 0) FROM ids_in_use)
          + row_number() OVER (PARTITION BY failed_seq ORDER BY first_seq),
          NULL) AS version_id,
       IF(failed_seq IS NULL, lines, 0) AS dependencies
FROM verdicts
