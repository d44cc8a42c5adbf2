"""I/O for the collector's exports, versioned tables and the shared scratch directory."""
