"""The trip feed as Structured Streaming jobs: first delivery per event, then windowed and running results."""
