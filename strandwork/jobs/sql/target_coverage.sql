WITH positions AS (
    SELECT line_id, name, chrom, unnest(generate_series(start_pos, end_pos)) AS position
    FROM features WHERE track = 'targets.bed'
)
SELECT line_id, name, min(depth) AS min_depth, max(depth) AS max_depth, avg(depth) AS mean_depth,
    count(*) FILTER (depth >= 30) AS bases_at_30
FROM (
    SELECT p.line_id, p.name, position, count(f.line_id) AS depth
    FROM positions p
    LEFT JOIN fragments f ON f.chrom = p.chrom AND position BETWEEN start_pos AND end_pos
    GROUP BY ALL
)
GROUP BY ALL
