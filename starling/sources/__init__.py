"""sources of the starling engine."""
