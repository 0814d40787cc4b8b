WITH lines AS (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name, length(line_text) AS width,
        contains(line_text, '>') AS is_header,
        line_id = max(line_id) OVER (PARTITION BY file_path, contains(line_text, '>')) AS is_last
    FROM reference_lines
),
files AS (
    SELECT file_path, file_name,
        count(*) FILTER (is_header) AS header_lines,
        count(*) FILTER (NOT is_header) AS sequence_lines,
        sum(if(is_header, 0, width))::BIGINT AS total_bases,
        regexp_extract(arg_min(line_text, line_id) FILTER (is_header), '>([^ \t]*)', 1)
            AS header_name,
        count(*) FILTER (NOT is_header AND width NOT BETWEEN if(is_last, 1, 50) AND 50)
            AS irregular_lines
    FROM lines GROUP BY ALL
)
SELECT file_path, regexp_replace(file_name, '\.fa$', '') AS chrom,
    file_name IN (SELECT known.chrom || '.fa' FROM known_chroms known) AS is_known,
    header_lines, sequence_lines, total_bases, header_name, irregular_lines,
    header_lines = 1 AND header_name = chrom AND total_bases > 0 AND irregular_lines = 0 AS is_valid
FROM files
