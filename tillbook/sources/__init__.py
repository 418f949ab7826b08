"""Input sources: declared schemas, data folders, CSV exports and delivered files."""
