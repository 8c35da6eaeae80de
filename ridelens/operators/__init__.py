"""Reusable DataFrame operators: size-checked lookups, top N per group, exact measures, PageRank rounds."""
