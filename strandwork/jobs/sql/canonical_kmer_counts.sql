SELECT kmer, sum(copies)::BIGINT AS kmer_count, count(*) AS sample_count,
    max(copies) AS max_sample_count
FROM (
    SELECT sample_uuid, least(run, mirrored) AS kmer, count(*) AS copies
    FROM read_runs WHERE length(run) = 31 GROUP BY ALL
)
GROUP BY ALL HAVING kmer_count > 1
