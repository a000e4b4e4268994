"""Customer, product and country clustering, and cluster evaluation metrics."""
