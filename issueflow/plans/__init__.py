"""The pipeline's models, layer by layer: bronze, silver, gold, marts, checks, enrichment and reports."""
