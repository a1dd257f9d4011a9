"""Zone geometries: parsing, repair, enrichment, validation, loading and spatial analysis."""
