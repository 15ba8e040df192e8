"""Column functions: UTC calendar fields, payload field reads and archive addresses."""
