"""DataFrame transformations and table writers, independent of where their input is stored."""
