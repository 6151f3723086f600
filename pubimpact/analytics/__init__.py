"""Bibliometric analyses and models over papers, records, articles and score series."""
