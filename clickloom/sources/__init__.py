"""Reading and writing: input tables, stored results, JSON exports and scratch space."""
