"""DataFrame -> DataFrame retail operators, grouped by subject."""
