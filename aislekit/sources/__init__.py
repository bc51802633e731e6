"""Reading and writing tables, delivered feed files and manifests."""
