"""Storage for job outputs: published tables, journals and shared scratch space."""
