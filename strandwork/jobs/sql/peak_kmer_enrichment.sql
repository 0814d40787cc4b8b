WITH occurrences AS (
    SELECT least(left(run, 6), right(mirrored, 6)) AS kmer, EXISTS (
        FROM peaks p WHERE p.chrom = g.chrom AND position BETWEEN p.start_pos AND p.end_pos - 5
    ) AS inside
    FROM genome_runs g WHERE length(run) >= 6
)
SELECT *, ((inside_count + 1) / (sum(inside_count) OVER () + 1))
    / ((outside_count + 1) / (sum(outside_count) OVER () + 1)) AS enrichment
FROM (
    SELECT kmer, count(*) FILTER (inside) AS inside_count,
        count(*) FILTER (NOT inside) AS outside_count
    FROM occurrences GROUP BY ALL
)
