SELECT sample_uuid,
    row_number() OVER (PARTITION BY sample_uuid ORDER BY file_path, line_id) AS output_line,
    chrom, start_pos, end_pos, lower(bases) AS bases
FROM extracted JOIN owners USING (file_path)
