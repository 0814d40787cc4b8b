SELECT b.line_id AS bed_line_id, t.line_id AS track_line_id, t.track, chrom,
    greatest(b.start_pos, t.start_pos) AS overlap_start, least(b.end_pos, t.end_pos) AS overlap_end,
    overlap_end::BIGINT - overlap_start + 1 AS overlap_bases
FROM bed_records b JOIN track_records t USING (chrom)
WHERE overlap_start <= overlap_end
