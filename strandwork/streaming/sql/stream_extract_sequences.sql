SELECT sample_uuid, line_id, chrom, start_pos, end_pos, lower(bases) AS bases
FROM extracted JOIN owners USING (file_path)
