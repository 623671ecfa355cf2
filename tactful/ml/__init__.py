"""Pipeline stages, training flows and scoring."""
