"""Shared corpus utilities: array kernels, scratch storage and skew-resistant graph operations."""
