"""Writers for topics and maintained tables, all replay-safe."""
