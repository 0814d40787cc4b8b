SELECT subject_code,
    row_number() OVER (
        PARTITION BY subject_code ORDER BY chrom, start_pos, end_pos, name, score, strand
    ) AS output_line,
    chrom, start_pos, end_pos, name, score, strand
FROM (
    SELECT DISTINCT subject_code, chrom, start_pos, end_pos, name, score, strand
    FROM sample_fragments JOIN sample_labels USING (sample_uuid) WHERE subject_code NOTNULL
)
