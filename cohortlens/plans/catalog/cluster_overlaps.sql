SELECT cluster_a, cluster_b, n_shared, jaccard FROM strong_overlaps
