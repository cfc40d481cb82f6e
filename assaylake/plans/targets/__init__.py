"""Target pipeline: classified targets, their drugs, and the top-target ranking for each disease."""
