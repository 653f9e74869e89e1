"""Plans: the star model, its measures, report queries, analytics and build jobs."""
