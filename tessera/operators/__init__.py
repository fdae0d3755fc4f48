"""Batch operators over grids and change logs, each a DataFrame -> DataFrame function."""
