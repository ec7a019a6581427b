"""Sales, product, customer and browsing analytics beyond the three core data marts."""
