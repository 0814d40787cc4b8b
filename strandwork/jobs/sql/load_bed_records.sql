SELECT file_path, line_no, file_name, chrom, start_pos, end_pos, if(is_record, name, NULL) AS name,
    if(is_record, score, NULL) AS score, if(is_record, strand, NULL) AS strand
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_id) AS line_no,
        field_count >= 6 AND score NOTNULL AS is_record
    FROM parsed WHERE source_table = 'bed_lines'
)
WHERE start_pos NOTNULL AND end_pos NOTNULL
