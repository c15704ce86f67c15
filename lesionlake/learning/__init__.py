"""The classifier on top of frozen features: pooling, normalisation, training and prediction."""
