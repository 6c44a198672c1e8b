"""DataFrame -> DataFrame operators: cleaning, typing, key checks, lookups."""
