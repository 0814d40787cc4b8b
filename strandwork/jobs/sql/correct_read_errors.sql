WITH trusted AS (
    SELECT unnest([word, reverse(translate(word, 'ACGT', 'TGCA'))]) AS kmer
    FROM (
        SELECT least(left(run, 21), right(mirrored, 21)) AS word
        FROM read_runs WHERE length(run) >= 21 GROUP BY ALL HAVING count(*) >= 3
    )
),
untrusted AS MATERIALIZED (
    SELECT line_id, read_length, position, left(ahead, 21) AS word
    FROM read_positions
    SEMI JOIN (FROM reads WHERE regexp_full_match(bases, '[ACGTN]+')) USING (line_id)
    WHERE length(ahead) >= 21 AND word NOT IN (FROM trusted)
),
-- The k-mers over each position for which all of them are untrusted.
suspects AS MATERIALIZED (
    SELECT line_id, position + shift AS read_pos, shift, word
    FROM untrusted, range(21) t(shift)
    QUALIFY count(*) OVER (PARTITION BY line_id, read_pos)
        = least(read_pos, read_length - 20) - greatest(read_pos - 20, 1) + 1
),
repairs AS (
    SELECT line_id, read_pos, word[shift + 1] AS old_base, base
    FROM suspects, unnest(['A', 'C', 'G', 'T']) t(base)
    GROUP BY ALL
    HAVING bool_and((left(word, shift) || base || word[shift + 2 :]) IN (FROM trusted))
)
SELECT line_id, read_pos::INTEGER AS read_pos, old_base, min(base) AS new_base
FROM repairs GROUP BY ALL HAVING count(*) = 1
