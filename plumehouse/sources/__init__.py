"""Data sources and sinks: table definitions, directory trees, the catalog and the shared scratch folder."""
