"""Change data capture for the two sales systems, F2 (snapshot and log) and F3 (topic)."""
