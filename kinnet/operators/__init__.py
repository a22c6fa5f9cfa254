"""DataFrame -> DataFrame operators of the product-network pipeline."""
