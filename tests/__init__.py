"""Warehouse tests. All people, record numbers, codes and amounts are synthetic."""
