"""Query plan patterns that tolerate data skew and executor loss."""
