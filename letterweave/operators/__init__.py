"""DataFrame transformations for extraction, cleaning and analysis."""
