SELECT line_id, track, name, strand,
    if(strand = '-', reverse(translate(forward, 'acgt', 'tgca')), forward) AS bases
FROM (
    SELECT features.*, lower(letters[start_pos : least(end_pos, chrom_length)]) AS forward
    FROM features JOIN chromosomes USING (chrom) WHERE start_pos <= chrom_length
)
