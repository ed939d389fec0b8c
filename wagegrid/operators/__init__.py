"""Pure DataFrame transformations; reading and writing stay with the callers."""
