"""Recurring reports for the risk team, computed from warehouse relations."""
