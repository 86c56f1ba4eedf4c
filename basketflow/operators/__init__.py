"""Recommendation operators: lazy DataFrame functions grouped by pipeline stage."""
