WITH counts AS (
    SELECT sample_uuid, least(left(run, 21), right(mirrored, 21)) AS kmer, count(*) AS multiplicity
    FROM read_runs WHERE length(run) >= 21 GROUP BY ALL
)
SELECT *, (sum(distinct_kmers) OVER (PARTITION BY sample_uuid ORDER BY multiplicity DESC)
    - distinct_kmers)::BIGINT AS kmers_above
FROM (SELECT sample_uuid, multiplicity, count(*) AS distinct_kmers FROM counts GROUP BY ALL)
