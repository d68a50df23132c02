"""Reading input tables and writing tables, lake objects and quarantines."""
