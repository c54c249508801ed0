"""End-to-end stages built from the operators: cleaning, keying, weather, features, predictions."""
