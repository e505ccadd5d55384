"""DataFrame transformations used to build the mart. Nothing here reads or writes a table."""
