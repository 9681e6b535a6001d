"""DataFrame transformations that form the building blocks of reconciliation."""
