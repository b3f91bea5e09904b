"""streaming of the starling engine."""
