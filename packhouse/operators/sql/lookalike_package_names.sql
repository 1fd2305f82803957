-- Written out by character, because DuckDB's levenshtein counts bytes.
WITH names AS (
    SELECT package_id, package_name, lower(strip_accents(package_name)) AS name
    FROM software_package
), forms AS (
    SELECT *, left(name, cut) AS head, substring(name, cut + 1 + dropped) AS tail
    FROM names, unnest(range(length(name) + 1)) AS cuts(cut), (VALUES (0), (1)) AS drops(dropped)
)
SELECT DISTINCT a.package_id AS package_id_1, b.package_id AS package_id_2,
       a.package_name AS package_name_1, b.package_name AS package_name_2,
       (a.name <> b.name)::int AS distance
FROM forms a JOIN forms b USING (head, tail)
WHERE a.package_id < b.package_id
