"""Data mart calculations, implemented as lazy DataFrame transformations."""
