SELECT header_id AS line_id, file_path,
    min(regexp_extract(line_text, '>([^ \t]*)', 1)) FILTER (is_header) AS record_name,
    count(*) FILTER (NOT is_header) AS line_count,
    upper(string_agg(if(is_header, '', line_text), '' ORDER BY place)) AS bases
FROM (
    SELECT file_path, line_text, is_header, line_id AS place,
        max(if(is_header, line_id, NULL))
            OVER (PARTITION BY file_path ORDER BY line_id) AS header_id
    FROM sample_lines WHERE line_text <> '' AND NOT is_marked
)
WHERE header_id NOTNULL
GROUP BY ALL
