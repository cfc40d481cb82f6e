"""Potency and selectivity across molecules, targets and assays."""
