"""Input schemas, batch and streaming readers, and output tables."""
