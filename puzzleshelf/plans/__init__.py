"""Business logic for the catalogue, composed from the operators."""
