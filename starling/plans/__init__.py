"""plans of the starling engine."""
