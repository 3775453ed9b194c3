"""Statistics for individual genes, gene pairs and the gene network."""
