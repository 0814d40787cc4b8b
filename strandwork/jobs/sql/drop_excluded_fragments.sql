SELECT line_id, file_path, chrom, start_pos, end_pos, name, score, strand
FROM fragments f
WHERE NOT EXISTS (
    FROM features e
    WHERE e.track = 'exclusions.bed' AND e.chrom = f.chrom
        AND e.start_pos <= f.end_pos AND f.start_pos <= e.end_pos
)
