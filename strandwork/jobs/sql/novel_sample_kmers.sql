WITH counts AS (
    SELECT sample_uuid, least(left(run, 25), right(mirrored, 25)) AS kmer, count(*) AS kmer_count
    FROM read_runs WHERE length(run) >= 25 GROUP BY ALL HAVING kmer_count > 1
),
known AS (
    SELECT least(left(run, 25), right(mirrored, 25)) AS kmer FROM genome_runs
    WHERE length(run) >= 25
)
SELECT *, count(*) OVER (PARTITION BY kmer) AS sample_count FROM counts ANTI JOIN known USING (kmer)
