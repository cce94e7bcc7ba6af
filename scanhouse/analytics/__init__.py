"""Reports over scans and facts, implemented as DataFrame transformations."""
