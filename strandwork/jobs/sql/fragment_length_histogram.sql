SELECT *, sum(fragment_count) OVER (PARTITION BY sample_uuid ORDER BY fragment_length)
    / sum(fragment_count) OVER (PARTITION BY sample_uuid) AS cumulative_share
FROM (
    SELECT sample_uuid, span::INTEGER AS fragment_length, count(*) AS fragment_count
    FROM sample_fragments GROUP BY ALL
)
