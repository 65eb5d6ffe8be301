"""Reports over events and counts, implemented as parameterised DataFrame transformations."""
