"""Retail pipeline: a sales star schema built from four normalized operational tables, with exports and reports."""
