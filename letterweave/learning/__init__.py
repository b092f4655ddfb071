"""Models that predict missing metadata and links, trained with Spark aggregations."""
