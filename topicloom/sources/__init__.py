"""Table definitions, data sources and sinks."""
