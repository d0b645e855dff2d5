"""Train, apply and evaluate land-use classifiers."""
