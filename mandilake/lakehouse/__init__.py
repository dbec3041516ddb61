"""Lakehouse transformations from the raw feed to typed purchases, Silver entities and Gold marts."""
