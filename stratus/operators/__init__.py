"""DataFrame-to-DataFrame operators over observations and responses."""
