"""functions of the starling engine."""
