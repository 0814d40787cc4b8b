SELECT source_table, file_path,
    CASE WHEN line_text IS NULL THEN 'unreadable'
        WHEN line_text = '' THEN 'blank'
        WHEN regexp_matches(line_text, '^(#|track |browser )') THEN 'comment'
        WHEN field_count < 3 THEN 'too_few_fields'
        WHEN start_pos IS NULL OR end_pos IS NULL THEN 'bad_position'
        WHEN end_pos < start_pos THEN 'inverted'
        WHEN start_pos < 1 THEN 'start_below_one'
        WHEN chrom NOT IN (FROM known_chroms) THEN 'unknown_chrom'
        WHEN field_count < 6 THEN 'region_only'
        WHEN score IS NULL THEN 'bad_score'
        ELSE 'ok' END AS verdict,
    count(*) AS line_count, min(line_no) AS first_line_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_table, file_path ORDER BY line_id) AS line_no
    FROM parsed
)
GROUP BY 1, 2, 3
