"""Column-to-column expressions that require no shuffle."""
