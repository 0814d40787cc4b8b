SELECT DISTINCT b.chrom, b.start_pos, b.end_pos, b.name, b.score, b.strand
FROM bed_records b JOIN track_records t USING (chrom)
WHERE t.track = 'targets.bed' AND greatest(b.start_pos, t.start_pos) <= least(b.end_pos, t.end_pos)
