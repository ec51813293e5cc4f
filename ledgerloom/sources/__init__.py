"""Storage I/O for input directories, deliveries, the warehouse and databases."""
