"""Scheduled streaming jobs. Each run processes the new files, writes its output and exits.

The jobs take the same arguments as those in :mod:`squadlake.plans`. Use the same ``store_dir``
for every run, since it also holds the streaming checkpoints.
"""
