"""Load jobs for landing, curation, change data capture, cleanup and maintenance."""
