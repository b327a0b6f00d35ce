"""Reports and loaders assembled from the operators."""
