"""DataFrame operators: landing selection, cleaning, enrichment and analysis."""
