-- A piece starts at its feature's start or just after an exclusion, and runs up to the next one.
WITH exclusions AS (FROM features WHERE track = 'exclusions.bed'),
starts AS (
    SELECT line_id, track, chrom, name, start_pos::BIGINT AS piece_start, end_pos FROM features
    UNION
    SELECT f.line_id, f.track, chrom, f.name, e.end_pos::BIGINT + 1, f.end_pos
    FROM features f JOIN exclusions e USING (chrom)
    WHERE e.end_pos >= f.start_pos AND e.end_pos < f.end_pos
)
SELECT s.line_id, s.track, s.chrom, s.name, piece_start::INTEGER AS start_pos,
    least(min(s.end_pos), min(e.start_pos) - 1) AS end_pos
FROM starts s LEFT JOIN exclusions e ON e.chrom = s.chrom AND e.end_pos >= piece_start
WHERE s.track <> 'exclusions.bed'
GROUP BY s.line_id, s.track, s.chrom, s.name, piece_start
HAVING coalesce(min(e.start_pos) > piece_start, true)
