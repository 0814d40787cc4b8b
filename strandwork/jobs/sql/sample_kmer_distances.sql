WITH counts AS (
    SELECT sample_uuid, least(left(run, 21), right(mirrored, 21)) AS kmer, count(*) AS copies
    FROM read_runs WHERE length(run) >= 21 GROUP BY ALL
),
sizes AS (SELECT sample_uuid, count(*) AS kmers, sum(copies) AS total FROM counts GROUP BY ALL),
shared AS (
    SELECT a.sample_uuid AS first_sample, b.sample_uuid AS second_sample, count(*) AS in_both,
        sum(a.copies + b.copies - abs(a.copies - b.copies)) AS agreeing
    FROM counts a JOIN counts b USING (kmer) GROUP BY ALL
)
SELECT a.sample_uuid AS sample_a, b.sample_uuid AS sample_b, coalesce(in_both, 0) AS shared_kmers,
    shared_kmers / (a.kmers + b.kmers - shared_kmers) AS jaccard,
    (a.total + b.total - coalesce(agreeing, 0)) / (a.total + b.total) AS bray_curtis
FROM sizes a JOIN sizes b ON a.sample_uuid < b.sample_uuid
LEFT JOIN shared ON first_sample = a.sample_uuid AND second_sample = b.sample_uuid
