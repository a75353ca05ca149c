"""Models that are trained on complaints, saved, and applied to new complaints."""
