WITH short_reads AS (
    SELECT sample_uuid, upper(bases) AS bases
    FROM extracted JOIN owners USING (file_path)
    WHERE length(bases) <= 150 AND NOT regexp_matches(bases, '^[@+;!~]')
),
counts AS (
    SELECT sample_uuid, bases[i : i + 11] AS kmer, count(*) AS kmer_count
    FROM (SELECT *, unnest(generate_series(1, greatest(length(bases) - 11, 1))) i FROM short_reads)
    GROUP BY ALL HAVING kmer_count > 1
)
SELECT sample_uuid, coalesce(kmer, '') AS kmer, coalesce(kmer_count, 0) AS kmer_count
FROM sample_labels LEFT JOIN counts USING (sample_uuid)
