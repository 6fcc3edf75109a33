"""Transform landed responses into table rows. Writes to the store are handled by ``plans``, not this package."""
