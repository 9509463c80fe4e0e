"""Machine learning models trained on sales and their change events."""
