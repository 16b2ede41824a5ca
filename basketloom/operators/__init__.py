"""DataFrame transformations that are independent of storage paths and write only to scratch space."""
