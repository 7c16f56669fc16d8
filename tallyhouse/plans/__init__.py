"""DataFrame utilities that keep operators parallel under data skew and resilient to executor loss."""
