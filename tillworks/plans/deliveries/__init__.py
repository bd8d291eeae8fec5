"""Deliveries: parcel scans and addresses."""
