"""Column expressions: coordinates and tiles, keys, the JSON cell codec and density rules."""
