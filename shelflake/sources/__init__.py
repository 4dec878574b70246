"""I/O for input tables, data lake zones, the catalog and job bookmarks."""
