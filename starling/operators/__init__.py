"""operators of the starling engine."""
