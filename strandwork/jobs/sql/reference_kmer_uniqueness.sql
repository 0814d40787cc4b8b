SELECT chrom, (position - 1) // 1000 * 1000 + 1 AS window_start, count(*) AS kmer_count,
    count(*) FILTER (copies = 1) AS unique_count, max(copies) AS max_multiplicity
FROM (
    SELECT *, count(*) OVER (PARTITION BY least(left(run, 24), right(mirrored, 24))) AS copies
    FROM genome_runs WHERE length(run) >= 24
)
GROUP BY ALL
