WITH words AS (
    SELECT unnest([left(run, 6), right(mirrored, 6)]) AS kmer FROM genome_runs
    WHERE length(run) >= 6
),
counts AS (SELECT kmer, count(*) AS copies FROM words GROUP BY ALL),
contexts AS (SELECT left(kmer, 5) AS context, count(*) AS total FROM words GROUP BY ALL),
read_words AS MATERIALIZED (
    SELECT line_id, left(run, 6) AS kmer, left(run, 5) AS context FROM read_runs
    WHERE length(run) >= 6
)
SELECT line_id, count(*) AS scored_kmers,
    avg(-log2((coalesce(copies, 0) + 1) / (coalesce(total, 0) + 4))) AS bits_per_base
FROM read_words LEFT JOIN counts USING (kmer) LEFT JOIN contexts USING (context) GROUP BY ALL
