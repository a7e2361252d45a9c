"""Jobs that process ad clicks on paid offers and their reported conversions."""
