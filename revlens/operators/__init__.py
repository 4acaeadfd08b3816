"""DataFrame -> DataFrame operators over reviews and related tables."""
