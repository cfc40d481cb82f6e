"""The runnable jobs, one package per area.

A job takes a session and the folder of landed tables, and returns its result. One that stores something also
takes an ``output_dir``; without it, it writes to a new folder in the cluster's shared scratch space. Beside
most jobs lies a ``.sql`` file that states the same result in plain SQL; see :mod:`assaylake.plans.sql`.
"""
