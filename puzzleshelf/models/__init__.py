"""Models trained on the catalogue. Each model is saved, and scoring uses the saved copy."""
