WITH donated AS (
    FROM bed_records JOIN owners USING (file_path) JOIN sample_labels USING (sample_uuid)
)
SELECT DISTINCT a.sample_uuid, b.sample_uuid AS other_sample,
    a.chrom, a.start_pos, a.end_pos, a.name, a.score, a.strand
FROM donated a JOIN donated b USING (subject_code, chrom)
WHERE a.sample_uuid <> b.sample_uuid
    AND greatest(a.start_pos, b.start_pos) <= least(a.end_pos, b.end_pos)
