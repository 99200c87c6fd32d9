"""Inputs: tables by name, review versions to ratings, bundle maps and factors, uploads."""
