"""Column expressions: coordinates, distances, tiles, model texts and run times."""
