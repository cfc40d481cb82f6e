"""The bioactivity track: bronze, silver and gold layers, multi-target mining, and gene probes."""
