"""Ready-made jobs: operators wired to a folder of tables and the estate settings."""
