-- uses: conformed_cells
SELECT * EXCLUDE (origin) FROM conformed_cells WHERE origin = 'cells'
