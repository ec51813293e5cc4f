"""Sketch- and sample-based estimates that trade a known error for much less shuffling."""
