"""Read-only reports over the stored transactions."""
