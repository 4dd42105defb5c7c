"""DataFrame-to-DataFrame operators of the medallion flow."""
