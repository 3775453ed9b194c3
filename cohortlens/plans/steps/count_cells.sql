SELECT count(*) AS n FROM stored_cells WHERE coalesce(diagnosis, '') NOT IN ('2', '3', '6', 'NA')
