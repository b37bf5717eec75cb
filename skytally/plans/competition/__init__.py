"""Carrier competition, market entry and market exit analysis."""
