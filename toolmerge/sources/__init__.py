"""Readers for raw deliveries and for landed tables, all with declared schemas."""
