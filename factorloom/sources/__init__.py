"""Storage access for the landing folder, the warehouse and scratch space."""
