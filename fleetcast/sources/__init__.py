"""Reading and writing trip data: the typed store, raw exports and id mappings."""
