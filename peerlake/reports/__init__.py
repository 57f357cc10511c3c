"""Analytical reports that transform trade, change or review DataFrames into a result DataFrame."""
