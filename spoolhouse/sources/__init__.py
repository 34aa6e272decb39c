"""Data sources and sinks: folders, databases, lake tables and the catalog."""
