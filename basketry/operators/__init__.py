"""DataFrame -> DataFrame analyses over the clean tables."""
