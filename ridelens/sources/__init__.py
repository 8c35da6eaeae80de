"""Table readers, the CSV source and sink, validated and incremental loading, shared working folders."""
