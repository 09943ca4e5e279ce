"""I/O for input tables, CSV files, persisted tables and the shared scratch directory."""
