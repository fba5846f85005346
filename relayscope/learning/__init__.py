"""Models trained on the stored records."""
