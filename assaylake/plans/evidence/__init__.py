"""Analysis of disease-target evidence, including joins with drug and chemistry data."""
