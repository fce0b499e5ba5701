-- The default walls, signs kept.
SELECT source_id FROM wall_sources
