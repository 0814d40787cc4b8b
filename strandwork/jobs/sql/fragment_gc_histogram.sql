SELECT sample_uuid, (100 * strong // known)::INTEGER AS gc_percent, count(*) AS fragment_count,
    avg(span) AS mean_length
FROM (
    SELECT sample_uuid, span, length(regexp_replace(bases, '[^CGcg]', '', 'g')) AS strong,
        length(regexp_replace(bases, '[^ACGTacgt]', '', 'g')) AS known
    FROM sample_fragments JOIN extracted USING (line_id)
)
WHERE known > 0 GROUP BY ALL
