"""DataFrame -> DataFrame operators over sales, profiles, forecasts and keyed tables."""
