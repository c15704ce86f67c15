"""Transformations for image columns: decoding, resizing, augmentation and feature extraction."""
