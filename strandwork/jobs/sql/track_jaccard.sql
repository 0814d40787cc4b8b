-- Between two neighbouring feature boundaries, a track covers either every position or none.
WITH cuts AS (
    SELECT DISTINCT chrom, unnest([start_pos, end_pos::BIGINT + 1]) AS position FROM features
),
covered AS (
    SELECT DISTINCT track, chrom, position, width
    FROM (SELECT *, lead(position) OVER (PARTITION BY chrom ORDER BY position) - position AS width
        FROM cuts)
    JOIN features USING (chrom) WHERE position BETWEEN start_pos AND end_pos
),
sizes AS (SELECT track, sum(width) AS bases FROM covered GROUP BY ALL),
shared AS (
    SELECT a.track AS first_track, b.track AS second_track, sum(a.width) AS bases
    FROM covered a JOIN covered b USING (chrom, position) GROUP BY ALL
)
SELECT a.track AS track_a, b.track AS track_b, coalesce(shared.bases, 0)::BIGINT AS shared_bases,
    (a.bases + b.bases - shared_bases)::BIGINT AS union_bases, shared_bases / union_bases AS jaccard
FROM sizes a JOIN sizes b ON a.track < b.track
LEFT JOIN shared ON first_track = a.track AND second_track = b.track
