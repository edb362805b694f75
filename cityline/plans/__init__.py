"""Composed jobs: each reads its input tables from a folder and returns or writes results."""
