"""Data quality profiling, gates and assertions."""
