SELECT sample_uuid, left(ahead, 21) AS kmer, count(*) AS kmer_count
FROM read_positions WHERE position = 1 OR length(ahead) >= 21
GROUP BY ALL HAVING kmer_count > 2
