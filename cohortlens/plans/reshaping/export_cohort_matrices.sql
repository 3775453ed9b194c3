SELECT matrix, pos, line FROM export_lines
