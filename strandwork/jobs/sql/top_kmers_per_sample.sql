SELECT sample_uuid,
    row_number() OVER (PARTITION BY sample_uuid ORDER BY kmer_count DESC, kmer)::INTEGER
        AS kmer_rank,
    kmer, kmer_count, read_count
FROM (
    SELECT sample_uuid, left(run, 12) AS kmer, count(*) AS kmer_count,
        count(DISTINCT line_id) AS read_count
    FROM read_runs WHERE length(run) >= 12 GROUP BY ALL
)
QUALIFY kmer_rank <= 20
