WITH presence AS (
    SELECT DISTINCT sample_uuid, diagnosis, least(left(run, 21), right(mirrored, 21)) AS kmer
    FROM read_runs JOIN sample_labels USING (sample_uuid)
    WHERE length(run) >= 21 AND diagnosis IN ('case', 'control')
),
cells AS (
    SELECT kmer, count(*) FILTER (diagnosis = 'case') AS a,
        count(*) FILTER (diagnosis = 'control') AS b,
        (SELECT count(DISTINCT sample_uuid) FROM presence WHERE diagnosis = 'case') - a AS c,
        (SELECT count(DISTINCT sample_uuid) FROM presence WHERE diagnosis = 'control') - b AS d
    FROM presence GROUP BY kmer
)
SELECT kmer, a AS case_samples, b AS control_samples, numerator / denominator AS chi_square,
    if(a * d > b * c, 'case', 'control') AS enriched_in
FROM (
    SELECT *, (a + b + c + d) * (a * d - b * c) * (a * d - b * c) AS numerator,
        (a + b) * (c + d) * (a + c) * (b + d) AS denominator
    FROM cells
)
WHERE denominator > 0 AND numerator >= 6 * denominator
