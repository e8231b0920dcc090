"""The trained model, the algorithms that rank movies with it, and the router that chooses among them."""
