"""Reading landed responses and reading/writing the stored tables."""
