"""Batch jobs: each reads its input, applies its quality gates and publishes its output."""
