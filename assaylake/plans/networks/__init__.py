"""Iterative graph analysis of molecule, target, disease and drug networks."""
