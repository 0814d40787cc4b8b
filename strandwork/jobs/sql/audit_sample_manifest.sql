WITH files AS (
    SELECT file_path, regexp_replace(file_path, '(?s)^.*/([^/?]+).*$', '\1') AS file_name,
        count(*) FILTER (is_listing) AS manifest_rows, count(DISTINCT sample_uuid) AS sample_count,
        count(*) FILTER (NOT is_listing) AS line_count
    FROM (
        SELECT bed_file_path_selected_sample AS file_path, sample_uuid, true AS is_listing
        FROM sample_manifest
        UNION ALL SELECT file_path, NULL, false FROM bed_lines
    )
    WHERE file_path NOTNULL GROUP BY ALL
)
SELECT *,
    CASE WHEN line_count = 0 THEN 'missing' WHEN sample_count = 0 THEN 'unlisted'
        WHEN sample_count > 1 THEN 'shared' ELSE 'ok' END AS status,
    count(*) OVER (PARTITION BY file_name) > 1 AS name_clash
FROM files
