"""DataFrame -> DataFrame operators: validation, merge and every query."""
