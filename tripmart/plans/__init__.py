"""Logical plans of the warehouse: staging, marts, reports and analyses."""
