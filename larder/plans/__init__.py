"""Jobs and reports over the recipe archive."""
