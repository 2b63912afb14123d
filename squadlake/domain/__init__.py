"""Athlete-monitoring business logic, implemented as DataFrame transformations."""
