SELECT chrom, row_no, start_pos, lower(line_text) AS bases FROM genome_lines
