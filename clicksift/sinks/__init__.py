"""Writers: text reports, versioned keyed stores and catalog tables."""
