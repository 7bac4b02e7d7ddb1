"""DataFrame -> DataFrame operators: reports, shaping, ingestion, analytics, graphs and models."""
