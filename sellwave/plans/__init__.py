"""Named jobs: each reads a folder of tables and returns the DataFrame it publishes."""
