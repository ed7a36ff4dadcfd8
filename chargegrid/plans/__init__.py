"""Business models built from the generic operators, one module per area."""
