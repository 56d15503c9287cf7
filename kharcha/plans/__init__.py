"""Ready-made jobs over stored tables, multi-step plans and their default parameters."""
