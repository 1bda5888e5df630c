"""DataFrame transformations that make up the enrichment pipeline."""
