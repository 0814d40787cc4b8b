SELECT sample_uuid, left(ahead, 6) AS kmer, count(*) AS kmer_count
FROM read_positions WHERE raw_length <= 150 AND (position = 1 OR length(ahead) >= 6)
GROUP BY ALL HAVING kmer_count > 1
