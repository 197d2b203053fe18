"""Reports on the sales star schema: an order-line fact with customer and product dimensions."""
