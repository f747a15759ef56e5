"""DataFrame -> DataFrame operators; column names are arguments with click defaults."""
