"""Models trained on sales and product master data."""
