"""Code book and column expressions."""
