"""Climate statistics on historical observations: normals, extremes, spells and rankings."""
