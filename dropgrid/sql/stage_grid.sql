SELECT cell_id, x, y, cell_status FROM grid_cells
