SELECT line_id, file_path, chrom, start_pos, end_pos,
    CASE WHEN end_pos < start_pos THEN 'inverted'
        WHEN chrom_length IS NULL THEN 'no_reference'
        WHEN end_pos < 1 OR start_pos > chrom_length THEN 'outside'
        WHEN start_pos < 1 OR end_pos > chrom_length THEN 'clipped' END AS reason,
    if(reason = 'clipped', least(end_pos, chrom_length) - greatest(start_pos, 1) + 1, 0)
        AS kept_bases
FROM regions LEFT JOIN chromosomes USING (chrom)
WHERE reason NOTNULL
