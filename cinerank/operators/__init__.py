"""DataFrame -> DataFrame operators; every constant is a keyword argument."""
