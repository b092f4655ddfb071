"""Multi-hop graph algorithms for correspondence networks."""
