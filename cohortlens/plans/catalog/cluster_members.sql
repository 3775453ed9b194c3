SELECT cluster_id, position::INT AS position, gene_id FROM listed_members
