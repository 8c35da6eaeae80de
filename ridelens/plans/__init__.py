"""The analyses as DataFrame functions: enrichment, reports, zone graph, quality, estimates, models, exports."""
