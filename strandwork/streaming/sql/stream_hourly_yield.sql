SELECT sample_uuid, date_trunc('hour', b.written_at) AS hour_start, count(span) AS fragment_count,
    coalesce(sum(span), 0)::BIGINT AS base_count, count(*) - count(span) AS rejected_count
FROM bed_lines b JOIN owners USING (file_path) LEFT JOIN fragments USING (line_id)
WHERE b.written_at NOTNULL GROUP BY ALL
