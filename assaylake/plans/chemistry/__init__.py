"""Molecular structure analysis: activity cliffs, analog search, scaffold series and identity resolution."""
