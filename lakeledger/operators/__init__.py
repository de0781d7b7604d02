"""Operators: DataFrame-to-DataFrame functions for cleaning, modelling, checking and analysing."""
