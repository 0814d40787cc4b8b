WITH RECURSIVE words(kmer) AS (
    SELECT ''
    UNION ALL SELECT kmer || unnest(['A', 'C', 'G', 'T']) FROM words WHERE length(kmer) < 5
),
counts AS (
    SELECT sample_uuid, left(run, 5) AS kmer, count(*) AS copies
    FROM read_runs WHERE length(run) >= 5 GROUP BY ALL
),
totals AS (SELECT sample_uuid, sum(copies)::BIGINT AS kmer_total FROM counts GROUP BY ALL)
SELECT sample_uuid, diagnosis, kmer_total,
    list(coalesce(copies, 0) / kmer_total ORDER BY kmer) AS frequencies
FROM (FROM totals, words WHERE length(kmer) = 5)
LEFT JOIN counts USING (sample_uuid, kmer) LEFT JOIN sample_labels USING (sample_uuid)
GROUP BY 1, 2, 3
