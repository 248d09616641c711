"""Inputs and outputs: given tables, the versioned lake and the paged API."""
