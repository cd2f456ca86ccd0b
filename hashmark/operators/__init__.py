"""DataFrame transformations, from raw plays to game features, folds and forecast metrics."""
