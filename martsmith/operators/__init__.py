"""Reusable table operators: ordered keys, ranks and tiles, fills, growth, unions, checks."""
