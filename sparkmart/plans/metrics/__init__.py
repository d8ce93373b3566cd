"""Weekly sales and inventory metrics."""
