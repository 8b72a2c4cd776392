"""Column expressions: delivery names, time of day, names, numbers, projection and distance."""
