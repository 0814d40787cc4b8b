WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.line_id AS from_id, b.line_id AS to_id
    FROM peaks a JOIN peaks b USING (chrom)
    WHERE 2 * (least(a.end_pos, b.end_pos)::BIGINT - greatest(a.start_pos, b.start_pos) + 1)
        >= greatest(a.span, b.span)
),
reached AS (
    FROM links
    UNION SELECT r.from_id, l.to_id FROM reached r JOIN links l ON r.to_id = l.from_id
)
SELECT cluster_id, chrom, min(start_pos) AS start_pos, max(end_pos) AS end_pos,
    count(*) AS peak_count, count(DISTINCT track) AS track_count
FROM peaks
JOIN (SELECT from_id AS line_id, min(to_id) AS cluster_id FROM reached GROUP BY ALL) USING (line_id)
GROUP BY ALL
