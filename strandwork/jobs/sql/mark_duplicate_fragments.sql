SELECT sample_uuid, line_id, count(*) OVER copies AS family_size,
    min(line_id) OVER copies AS kept_line_id, line_id <> kept_line_id AS is_duplicate
FROM sample_fragments
WINDOW copies AS (PARTITION BY sample_uuid, chrom, start_pos, end_pos, strand)
