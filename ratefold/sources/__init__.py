"""Inputs and outputs: typed tables, delimited text, stored results and scratch space."""
